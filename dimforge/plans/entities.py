"""Entity specifications: which raw columns identify and describe each entity.

A dimension is described as data (key columns, the identifying column that
must be present, typed attributes) and one builder turns any spec into a
DataFrame, so the star and snowflake models share a single code path.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.columns import clean, natural_key, to_date, to_decimal, to_int
from dimforge.operators.dedup import keep_first
from dimforge.operators.keys import dense_key_by_digest, lookup_key


@dataclass(frozen=True)
class Attribute:
    """One dimension column taken from a raw column, with its type."""

    name: str
    source: str
    kind: str = "text"  # text | int | decimal | date
    precision: int = 18
    scale: int = 2

    def expr(self, strict: bool) -> Column:
        value = clean(self.source)
        what = f"{self.kind} in {self.source}"
        if self.kind == "int":
            return to_int(value, strict, what)
        if self.kind == "decimal":
            return to_decimal(value, self.precision, self.scale, strict, what)
        if self.kind == "date":
            return to_date(value, strict, what)
        return value


def text(name: str, source: str | None = None) -> Attribute:
    return Attribute(name, source or name)


@dataclass(frozen=True)
class EntitySpec:
    """How one entity is identified and described in the flat sales record."""

    entity: str
    key_columns: tuple[str, ...]
    required: str
    attributes: tuple[Attribute, ...]
    # Clean raw columns carried from the first row only to resolve links.
    link_columns: tuple[str, ...] = field(default=())
    # Entities of the same row that this one refers to, carried as their digest.
    parents: tuple[EntitySpec, ...] = field(default=())

    @property
    def table(self) -> str:
        return f"dim_{self.entity}"

    @property
    def key(self) -> str:
        return f"{self.entity}_key"

    @property
    def natural_key(self) -> str:
        return f"{self.entity}_natural_key"

    def natural_key_expr(self) -> Column:
        """The row's natural key, NULL when the identifying column is blank."""
        return F.when(clean(self.required).isNotNull(), natural_key(*self.key_columns))

    @property
    def digest(self) -> str:
        return f"_{self.entity}_digest"

    def digest_expr(self) -> Column:
        """The natural key as 16 bytes, half of its text: what rows carry through shuffles."""
        return F.unhex(self.natural_key_expr()).alias(self.digest)


def entity_dimension(raw: DataFrame, spec: EntitySpec, strict: bool = False) -> DataFrame:
    """One row per natural key, attributes from the key's first raw row.

    Rows whose identifying column is blank are dropped first.  Typed values
    are computed on every kept row, so a strict build fails on any bad value
    a kept row holds, not only on the first row's.  Keys rank the natural
    key ascending from 1.  Only digests are sorted for that: reading the key
    columns again costs less than moving whole rows once more.
    """
    attrs = [a.expr(strict).alias(a.name) for a in spec.attributes]
    links = [clean(c).alias(f"_link_{c}") for c in spec.link_columns]
    parents = [p.digest_expr() for p in spec.parents]
    rows = raw.select("source_row_id", spec.digest_expr(), *attrs, *links, *parents)
    carried = [c for c in rows.columns if c not in ("source_row_id", spec.digest)]
    first = keep_first(rows.where(F.col(spec.digest).isNotNull()), spec.digest, "source_row_id", carried)
    members = raw.select(spec.digest_expr()).where(F.col(spec.digest).isNotNull()).distinct()
    keyed = first.join(dense_key_by_digest(members, spec.key, spec.digest), spec.digest)
    return keyed.select(spec.key, F.lower(F.hex(spec.digest)).alias(spec.natural_key), *carried)


def lookup_entity(df: DataFrame, dim: DataFrame, spec: EntitySpec, hashed: bool = False) -> DataFrame:
    """Replace the digest of an entity in ``df`` by its surrogate key in ``dim``, NULL without a match.

    With ``hashed``, ``df`` holds :func:`digest_hash` in place of the digest.
    """
    digest = F.unhex(spec.natural_key)
    side = dim.select((digest_hash(digest) if hashed else digest).alias("_digest"), spec.key)
    return lookup_key(df, side, "_digest", spec.key, left_on=[spec.digest]).drop(spec.digest)


def digest_hash(digest: Column) -> Column:
    """Eight bytes in place of the sixteen of a digest, NULL for NULL."""
    return F.when(digest.isNotNull(), F.xxhash64(digest))


def with_shared_hashes(dims: dict[str, DataFrame], specs: tuple[EntitySpec, ...]) -> set[str]:
    """The entities of which two members have the same :func:`digest_hash`; hardly ever any."""
    hashes = [
        dims[s.table].select(F.lit(s.entity).alias("entity"), digest_hash(F.unhex(s.natural_key)).alias("hash"))
        for s in specs
    ]
    counts = reduce(DataFrame.unionByName, hashes).groupBy("entity", "hash").count()
    return {row.entity for row in counts.where("count > 1").select("entity").distinct().collect()}


def lookup_entities(df: DataFrame, dims: dict[str, DataFrame], specs: tuple[EntitySpec, ...]) -> DataFrame:
    """:func:`lookup_entity` for several entities, those with the fewest members first.

    Their small dimensions are broadcast, so their digests are gone before the
    first join that has to shuffle ``df``.  ``dims`` must have a member for every
    digest in ``df``: where no two members share a hash, equal hashes then mean
    equal digests, and only the hashes are shuffled.
    """
    shared = with_shared_hashes(dims, specs)
    hashed = [s for s in specs if s.entity not in shared]
    df = df.withColumns({s.digest: digest_hash(F.col(s.digest)) for s in hashed})
    for spec in sorted(specs, key=lambda s: FEWEST_FIRST.index(s.entity)):
        df = lookup_entity(df, dims[spec.table], spec, spec in hashed)
    return df


FEWEST_FIRST = ("store", "supplier", "seller", "product", "customer", "pet")


CUSTOMER_KEY_COLUMNS = ("sale_customer_id", "customer_email")
STORE_KEY_COLUMNS = (
    "store_name",
    "store_location",
    "store_city",
    "store_state",
    "store_country",
    "store_phone",
    "store_email",
)
SUPPLIER_KEY_COLUMNS = (
    "supplier_name",
    "supplier_contact",
    "supplier_email",
    "supplier_phone",
    "supplier_address",
    "supplier_city",
    "supplier_country",
)
PRODUCT_KEY_COLUMNS = (
    "sale_product_id",
    "product_name",
    "product_category",
    "pet_category",
    "product_price",
    "product_quantity",
    "product_weight",
    "product_color",
    "product_size",
    "product_brand",
    "product_material",
    "product_description",
    "product_release_date",
    "product_expiry_date",
)
PET_KEY_COLUMNS = (
    "sale_customer_id",
    "customer_email",
    "customer_pet_name",
    "customer_pet_type",
    "customer_pet_breed",
)

# ---------------------------------------------------------------- star model

STAR_CUSTOMER = EntitySpec(
    "customer",
    CUSTOMER_KEY_COLUMNS,
    "customer_email",
    (
        Attribute("source_customer_id", "sale_customer_id", "int"),
        text("customer_first_name"),
        text("customer_last_name"),
        text("customer_email"),
        Attribute("customer_age", "customer_age", "int"),
        text("customer_country"),
        text("customer_postal_code"),
    ),
)

STAR_SELLER = EntitySpec(
    "seller",
    (
        "sale_seller_id",
        "seller_email",
        "seller_first_name",
        "seller_last_name",
        "seller_country",
        "seller_postal_code",
    ),
    "seller_email",
    (
        Attribute("source_seller_id", "sale_seller_id", "int"),
        text("seller_first_name"),
        text("seller_last_name"),
        text("seller_email"),
        text("seller_country"),
        text("seller_postal_code"),
    ),
)

STAR_STORE = EntitySpec(
    "store", STORE_KEY_COLUMNS, "store_name", tuple(text(c) for c in STORE_KEY_COLUMNS)
)

STAR_SUPPLIER = EntitySpec(
    "supplier",
    SUPPLIER_KEY_COLUMNS,
    "supplier_name",
    tuple(text(c) for c in SUPPLIER_KEY_COLUMNS),
)

STAR_PRODUCT = EntitySpec(
    "product",
    PRODUCT_KEY_COLUMNS,
    "product_name",
    (
        Attribute("source_product_id", "sale_product_id", "int"),
        text("product_name"),
        text("product_category_name", "product_category"),
        text("pet_category_name", "pet_category"),
        text("brand_name", "product_brand"),
        Attribute("product_price", "product_price", "decimal", 18, 2),
        Attribute("product_quantity", "product_quantity", "int"),
        Attribute("product_weight", "product_weight", "decimal", 18, 4),
        text("product_color"),
        text("product_size"),
        text("product_material"),
        text("product_description"),
        Attribute("product_rating", "product_rating", "decimal", 18, 4),
        Attribute("product_reviews", "product_reviews", "int"),
        Attribute("product_release_date", "product_release_date", "date"),
        Attribute("product_expiry_date", "product_expiry_date", "date"),
    ),
)

STAR_PET = EntitySpec(
    "pet",
    PET_KEY_COLUMNS,
    "customer_pet_name",
    (
        text("pet_name", "customer_pet_name"),
        text("pet_type_name", "customer_pet_type"),
        text("pet_breed", "customer_pet_breed"),
    ),
)

# Fact foreign keys in column order.
STAR_ENTITIES = (STAR_CUSTOMER, STAR_SELLER, STAR_PRODUCT, STAR_STORE, STAR_SUPPLIER, STAR_PET)
# Tables in the order they are built and written.
STAR_BUILD_ORDER = (STAR_CUSTOMER, STAR_SELLER, STAR_STORE, STAR_SUPPLIER, STAR_PRODUCT, STAR_PET)

# ----------------------------------------------------------- snowflake model

SNOW_SUPPLIER = EntitySpec(
    "supplier",
    SUPPLIER_KEY_COLUMNS,
    "supplier_name",
    tuple(
        text(c)
        for c in (
            "supplier_name",
            "supplier_contact",
            "supplier_email",
            "supplier_phone",
            "supplier_address",
        )
    ),
    link_columns=("supplier_city", "supplier_country"),
)

SNOW_STORE = EntitySpec(
    "store",
    STORE_KEY_COLUMNS,
    "store_name",
    tuple(
        text(c) for c in ("store_name", "store_location", "store_state", "store_phone", "store_email")
    ),
    link_columns=("store_city", "store_country"),
)

SNOW_CUSTOMER = EntitySpec(
    "customer",
    CUSTOMER_KEY_COLUMNS,
    "customer_email",
    (
        Attribute("source_customer_id", "sale_customer_id", "int"),
        text("customer_first_name"),
        text("customer_last_name"),
        text("customer_email"),
        Attribute("customer_age", "customer_age", "int"),
        text("customer_postal_code"),
    ),
    link_columns=("customer_country",),
)

SNOW_SELLER = EntitySpec(
    "seller",
    ("sale_seller_id", "seller_email", "store_name", "store_location", "store_city", "store_country"),
    "seller_email",
    (
        Attribute("source_seller_id", "sale_seller_id", "int"),
        text("seller_first_name"),
        text("seller_last_name"),
        text("seller_email"),
        text("seller_postal_code"),
    ),
    link_columns=("seller_country",),
    parents=(SNOW_STORE,),
)

SNOW_PRODUCT = EntitySpec(
    "product",
    (*PRODUCT_KEY_COLUMNS, "supplier_name", "supplier_email"),
    "product_name",
    (
        Attribute("source_product_id", "sale_product_id", "int"),
        text("product_name"),
        Attribute("product_price", "product_price", "decimal", 12, 2),
        Attribute("product_quantity", "product_quantity", "int"),
        Attribute("product_weight", "product_weight", "decimal", 12, 2),
        text("product_color"),
        text("product_size"),
        text("product_material"),
        text("product_description"),
        Attribute("product_rating", "product_rating", "decimal", 3, 1),
        Attribute("product_reviews", "product_reviews", "int"),
        Attribute("product_release_date", "product_release_date", "date"),
        Attribute("product_expiry_date", "product_expiry_date", "date"),
    ),
    link_columns=("product_category", "pet_category", "product_brand"),
    parents=(SNOW_SUPPLIER,),
)

SNOW_PET = EntitySpec(
    "pet",
    PET_KEY_COLUMNS,
    "customer_pet_name",
    (text("pet_name", "customer_pet_name"), text("pet_breed", "customer_pet_breed")),
    link_columns=("customer_pet_type",),
    parents=(SNOW_CUSTOMER,),
)
