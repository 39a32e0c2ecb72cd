"""Readers and writers for the action log, profiles, products, tasks and exports."""

from sessionlens.sources.tables import (
    read_actions,
    read_products,
    read_session_records,
    read_tasks,
    read_users,
    scan_actions,
    scan_users,
)

__all__ = [
    "read_actions",
    "read_products",
    "read_session_records",
    "read_tasks",
    "read_users",
    "scan_actions",
    "scan_users",
]
