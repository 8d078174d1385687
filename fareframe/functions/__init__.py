"""Column-level helpers; every function returns a ``pyspark.sql.Column``."""

from fareframe.functions.casts import round_half_away, to_cents, whole_int
from fareframe.functions.decode import decode, decode_flag, flag_not_in, normalize_placeholders
from fareframe.functions.keys import key_text, surrogate_key
from fareframe.functions.metrics import average_speed, duration_minutes, guarded_percentage
from fareframe.functions.time import boundary_diff, epoch_ticks, hour_start, month_start

__all__ = [
    "average_speed",
    "duration_minutes",
    "guarded_percentage",
    "hour_start",
    "boundary_diff",
    "decode",
    "decode_flag",
    "epoch_ticks",
    "flag_not_in",
    "key_text",
    "month_start",
    "normalize_placeholders",
    "round_half_away",
    "surrogate_key",
    "to_cents",
    "whole_int",
]
