"""Column-level building blocks: payload codec, time labels and KPI formats."""

from roadpulse.functions.codec import decoded_columns, encode_payload, parse_payloads, problem_column
from roadpulse.functions.labels import (clock_label, cutoff, day_part, day_part_baseline,
                                        one_decimal, online_status, slot_label)

__all__ = ["decoded_columns", "encode_payload", "parse_payloads", "problem_column",
           "clock_label", "cutoff", "day_part", "day_part_baseline", "one_decimal",
           "online_status", "slot_label"]
