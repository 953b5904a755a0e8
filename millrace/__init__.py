"""Warehouse, lakehouse and streaming jobs written with the PySpark DataFrame API."""

from millrace.session import build_session
from millrace.workspace import Workspace

__all__ = ["Workspace", "build_session"]
