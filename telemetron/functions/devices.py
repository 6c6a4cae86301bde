"""Device key rules for Bluetooth readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six pairs of hex digits, all separated by ':' or all by '-', any case.
_ADDRESS_ANY = r"^(?i)([0-9a-f]{2}(:[0-9a-f]{2}){5}|[0-9a-f]{2}(-[0-9a-f]{2}){5})\z"
# Canonical form: upper-case hex pairs separated by ':'.
_ADDRESS_CANONICAL = r"^[0-9A-F]{2}(:[0-9A-F]{2}){5}\z"


def is_address(mac: Column) -> Column:
    return mac.rlike(_ADDRESS_ANY)


def normalize_device(mac: Column) -> Column:
    """Device id of a key: an address in upper case with ':'; any other key as sent."""
    return F.when(is_address(mac), F.upper(F.translate(mac, "-", ":"))).otherwise(mac)


def mac_kind(mac: Column) -> Column:
    """``canonical``, ``variant`` (case or '-' differs) or ``other``."""
    return (
        F.when(mac.rlike(_ADDRESS_CANONICAL), "canonical")
        .when(is_address(mac), "variant")
        .otherwise("other")
    )
