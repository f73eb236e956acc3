"""Text expressions: match keys, number rendering and row fingerprints."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every customer address is rendered with this fixed locality suffix; the
# zip code is deliberately not part of the address.
ADDRESS_SUFFIX = "Atlanta, USA"

# Marker written for a null attribute by the null-safe customer fingerprint.
NULL_MARKER = "\\N"

# Attributes that make up the customer fingerprint, in hashing order.
CUSTOMER_TRACKED = ["full_name", "username", "password", "email", "phone",
                    "full_address", "geolocation"]


def normalize_key(c) -> Column:
    """Case-folded match key: lower case, then leading and trailing U+0020
    spaces removed. Tabs and other white space are kept, and no Unicode
    normalization is applied, so decomposed accents stay distinct."""
    return F.trim(F.lower(_col(c)))


def number_text(c, scale: int = 4) -> Column:
    """A double rounded half-up to ``scale`` decimals and printed in plain
    notation without trailing zeros or a trailing point: 100.5, 110,
    10000000, 9.99. Null stays null."""
    fixed = _col(c).cast(f"decimal(38,{scale})").cast("string")
    return F.regexp_replace(fixed, r"\.?0+$", "")


def exact_number(c) -> Column:
    """The whole number that a text spells as Spark writes it, null for any other text:
    '7' gives 7, '007' and ' 7' give null. Joins on it move and compare less than on text."""
    number = _col(c).try_cast("bigint")
    return F.when(number.cast("string") == _col(c), number)


def product_hash(title="title", category="category", price="price") -> Column:
    """Fingerprint of the tracked product attributes: MD5 of
    ``title|category|price_text``, null if any part is null. The category
    is hashed raw, so a change of case or spacing counts as a change."""
    text = F.concat(_col(title), F.lit("|"), _col(category), F.lit("|"), number_text(price))
    return F.md5(text)


def customer_attributes(first="name_first", last="name_last", number="address_number",
                        street="address_street", city="address_city",
                        lat="address_geolocation_lat", long="address_geolocation_long",
                        suffix: str = ADDRESS_SUFFIX) -> dict[str, Column]:
    """Derived customer attributes. Null parts become empty text."""
    def part(c):
        return F.coalesce(_col(c).cast("string"), F.lit(""))

    return {
        "full_name": F.concat(part(first), F.lit(" "), part(last)),
        "full_address": F.concat(part(number), F.lit(", "), part(street), F.lit(", "),
                                 part(city), F.lit(", " + suffix)),
        "geolocation": F.concat(part(lat), F.lit(", "), part(long)),
    }


def customer_hash(null_safe: bool = False, tracked=CUSTOMER_TRACKED) -> Column:
    """Fingerprint of the tracked customer attributes joined with ``|``.

    Strict (default): null when any attribute is null, so such a customer can
    never register a change. Null-safe: a null attribute is written as ``\\N``
    and the fingerprint is never null."""
    if null_safe:
        return F.md5(F.concat_ws("|", *[F.coalesce(F.col(c), F.lit(NULL_MARKER)) for c in tracked]))
    parts = []
    for i, c in enumerate(tracked):
        if i:
            parts.append(F.lit("|"))
        parts.append(F.col(c))
    return F.md5(F.concat(*parts))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
