"""Predefined document kinds."""

from docketry.presets.checked_orders import CHECKED_ORDERS
from docketry.presets.invoices import INVOICE_COPIES, INVOICES
from docketry.presets.repair_orders import REPAIR_ORDERS, SCANNED_ORDERS
from docketry.presets.scheduling import SCHEDULED_ORDERS, SCHEDULING

__all__ = [
    "CHECKED_ORDERS",
    "INVOICES",
    "INVOICE_COPIES",
    "REPAIR_ORDERS",
    "SCANNED_ORDERS",
    "SCHEDULED_ORDERS",
    "SCHEDULING",
]
