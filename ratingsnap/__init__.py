"""Point-in-time credit-rating reports over a versioned warehouse, on Spark."""

from ratingsnap.plans.report import build_report, build_reports
from ratingsnap.session import build_session
from ratingsnap.sources.stored_table import StoredTable
from ratingsnap.sources.warehouse import Warehouse

__all__ = ["StoredTable", "Warehouse", "build_report", "build_reports", "build_session"]
