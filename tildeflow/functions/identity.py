"""Natural keys and deterministic name-based (version 5) product identifiers."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespace of product identifiers: the version-5 UUID of the DNS name 'fda.gov'.
PRODUCT_NAMESPACE = uuid.UUID("bc2ddd3e-90a1-58f5-bdab-29da875f6286")


def source_id(application: Column, product: Column, status: Column) -> Column:
    """Application, product and status joined without separator; null if any is null."""
    return F.concat(application, product, status)


def uuid5(name: Column, namespace: uuid.UUID = PRODUCT_NAMESPACE) -> Column:
    """RFC 4122 version-5 UUID of the UTF-8 bytes of ``name``, as 36 lower-case characters.

    SHA-1 over namespace bytes and name; the version nibble becomes 5 and the
    variant bits 10.  Null names give null.
    """
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace.hex)), F.encode(name, "UTF-8")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat(
        F.substring(digest, 1, 8),
        F.lit("-"),
        F.substring(digest, 9, 4),
        F.lit("-5"),
        F.substring(digest, 14, 3),
        F.lit("-"),
        variant,
        F.substring(digest, 18, 3),
        F.lit("-"),
        F.substring(digest, 21, 12),
    )


def product_uuid(source_id_col: Column) -> Column:
    """The product identifier of a natural key."""
    return uuid5(source_id_col, PRODUCT_NAMESPACE)
