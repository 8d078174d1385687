from fareframe.cli import main

main()
