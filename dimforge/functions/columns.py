"""Column expressions that clean, type and key the flat sales record.

Every function here returns a ``Column`` built from Spark's built-in
functions, so the work stays inside whole-stage code generation and is
evaluated on the executors next to the data.  Nothing here touches rows in
Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

# The 50 text columns of a sales export, in the export's column order.
SALE_COLUMNS: tuple[str, ...] = (
    "id",
    "customer_first_name",
    "customer_last_name",
    "customer_age",
    "customer_email",
    "customer_country",
    "customer_postal_code",
    "customer_pet_type",
    "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name",
    "seller_last_name",
    "seller_email",
    "seller_country",
    "seller_postal_code",
    "product_name",
    "product_category",
    "product_price",
    "product_quantity",
    "sale_date",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "sale_total_price",
    "store_name",
    "store_location",
    "store_city",
    "store_state",
    "store_country",
    "store_phone",
    "store_email",
    "pet_category",
    "product_weight",
    "product_color",
    "product_size",
    "product_brand",
    "product_material",
    "product_description",
    "product_rating",
    "product_reviews",
    "product_release_date",
    "product_expiry_date",
    "supplier_name",
    "supplier_contact",
    "supplier_email",
    "supplier_phone",
    "supplier_address",
    "supplier_city",
    "supplier_country",
)

# Text that is accepted as a value of each type (after cleaning).
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Lenient integers also take a fractional tail and keep the integer part.
LENIENT_INTEGER_TEXT = r"^([+-]?[0-9]+)(\.[0-9]*)?$"
DATE_PATTERN = "M/d/yyyy"
NULL_KEY_PART = "<null>"
KEY_SEPARATOR = "|"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: str | Column) -> Column:
    """Trim U+0020 spaces at both ends; an empty result becomes NULL.

    Spark's ``trim`` removes spaces only, so tabs and no-break spaces stay,
    exactly as the cleaning rule asks.
    """
    trimmed = F.trim(_col(c))
    return F.when(trimmed != F.lit(""), trimmed)


def natural_key(*parts: str | Column) -> Column:
    """Lower-case hex MD5 of the cleaned, lower-cased parts joined by ``|``.

    A blank part hashes as ``<null>``, so case and padding of a key column
    never change the key.  Parts are expected to be *raw* text columns; the
    key is computed on text, before any typing, so ``10.5`` and ``10.50``
    give different keys.
    """
    pieces = [F.coalesce(F.lower(clean(p)), F.lit(NULL_KEY_PART)) for p in parts]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *pieces))


def _fail_if_unparsed(value: Column, parsed: Column, what: str) -> Column:
    """Raise when a non-NULL ``value`` did not give a ``parsed`` value."""
    message = F.concat(F.lit(f"unparseable {what}: '"), value, F.lit("'"))
    return F.when(value.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def to_int(value: str | Column, strict: bool = False, what: str = "integer") -> Column:
    """Clean text to a 32-bit integer.

    Lenient: digit text, with a fractional tail cut (``'1.5'`` gives 1);
    anything else is NULL.  Strict: only sign and digits are accepted, and
    any other non-blank text fails the job.
    """
    v = _col(value)
    if strict:
        parsed = F.when(v.rlike(INTEGER_TEXT), v.try_cast(IntegerType()))
        return _fail_if_unparsed(v, parsed, what)
    digits = F.regexp_extract(v, LENIENT_INTEGER_TEXT, 1)
    return F.when(digits != F.lit(""), digits.try_cast(IntegerType()))


def to_decimal(
    value: str | Column, precision: int, scale: int, strict: bool = False, what: str = "decimal"
) -> Column:
    """Clean text to ``decimal(precision, scale)``, rounding half up."""
    v = _col(value)
    parsed = F.when(v.rlike(DECIMAL_TEXT), v.try_cast(DecimalType(precision, scale)))
    return _fail_if_unparsed(v, parsed, what) if strict else parsed


def to_date(value: str | Column, strict: bool = False, what: str = "date") -> Column:
    """Clean month/day/four-digit-year text to a date; leading zeros optional."""
    v = _col(value)
    parsed = F.when(v.rlike(DATE_TEXT), F.try_to_date(v, DATE_PATTERN))
    return _fail_if_unparsed(v, parsed, what) if strict else parsed


def is_valid_integer(value: str | Column) -> Column:
    v = _col(value)
    return v.isNull() | (v.rlike(INTEGER_TEXT) & v.try_cast(IntegerType()).isNotNull())


def is_valid_decimal(value: str | Column) -> Column:
    v = _col(value)
    return v.isNull() | v.rlike(DECIMAL_TEXT)


def is_valid_date(value: str | Column) -> Column:
    v = _col(value)
    return v.isNull() | (v.rlike(DATE_TEXT) & F.try_to_date(v, DATE_PATTERN).isNotNull())


def unit_price(total: str | Column, quantity: str | Column, scale: int = 2) -> Column:
    """Total divided by quantity, rounded half up; NULL for a zero or NULL input."""
    return F.round(F.try_divide(_col(total), _col(quantity)), scale)


def half_up_mean(c: str | Column, scale: int = 2) -> Column:
    """Mean of the non-NULL values, rounded half up, computed in decimal.

    ``avg`` on decimals rounds to six places before a second rounding could
    apply, which can move a half-cent tie; sum over count does not.
    """
    return F.round(F.try_divide(F.sum(_col(c)), F.count(_col(c))), scale)


def hex_prefix_bucket(key: str | Column, digits: int = 3) -> Column:
    """Order-preserving bucket of a hex digest: its first ``digits`` characters."""
    return F.substring(_col(key), 1, digits)


def byte_prefix_bucket(text: str | Column, n_bytes: int = 2) -> Column:
    """Order-preserving bucket of any string: hex of its first UTF-8 bytes.

    Binary string order equals the order of these prefixes, then of the full
    value within one prefix, so ranking inside buckets gives a global rank.
    """
    return F.substring(F.hex(_col(text).cast("binary")), 1, 2 * n_bytes)
