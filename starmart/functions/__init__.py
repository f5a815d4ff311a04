"""Column expressions shared by the operators.  All are built-in Spark functions, so they run
inside whole-stage code generation on the executors."""

from starmart.functions.money import gross_amount, net_amount, round_cents
from starmart.functions.parse import parse_decimal, parse_timestamp, parse_whole, whole_value
from starmart.functions.text import is_na_token, normalize, strip

__all__ = [
    "gross_amount", "net_amount", "round_cents", "parse_decimal", "parse_timestamp",
    "parse_whole", "whole_value", "is_na_token", "normalize", "strip",
]
