"""Column expressions shared by the operators (all JVM-side built-ins)."""

from keyflow.functions.labels import equals_ignore_case, matches_label
from keyflow.functions.text import java_space_split
from keyflow.functions.times import (epoch_day, millis_to_timestamp, positive_millis,
                                     timestamp_to_millis, truncate_millis, utc_message_time)

__all__ = [
    "equals_ignore_case", "matches_label", "java_space_split", "epoch_day",
    "millis_to_timestamp", "positive_millis", "timestamp_to_millis",
    "truncate_millis", "utc_message_time",
]
