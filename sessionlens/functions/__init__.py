"""Column expressions shared by the operators; all run inside the JVM."""

from sessionlens.functions.actions import action_kind, parse_action_time, utc_day, utc_hour, utc_text
from sessionlens.functions.lists import id_list, split_tokens

__all__ = ["action_kind", "parse_action_time", "utc_day", "utc_hour", "utc_text", "id_list", "split_tokens"]
