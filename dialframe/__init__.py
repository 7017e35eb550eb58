"""Spark jobs for a telephone-survey service: contact imports, answer exports, cohorts and table maintenance."""

from dialframe.session import build_session
from dialframe.sources.tables import Tables
from dialframe.sources.warehouse import Warehouse

__all__ = ["Tables", "Warehouse", "build_session"]
