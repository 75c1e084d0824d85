"""The raw API request log as typed feeds.

Each log row is one HTTP request: method, path, content type and body. This
module names the kind of each request from its method and path, drops
redelivered copies (rows with an equal ``request_id`` are identical), and
parses bodies - JSON objects or URL-encoded forms - into a
``map<string,string>`` keyed by the application's own field names, so
operators look fields up by name and numeric text stays text until the
operator decides how to read it.

Filters on kind are applied before the de-duplication so that Parquet
pushdown and column pruning reach the scan of the (large) log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxflow.functions.columns import iso_date

# (kind, method, path pattern, whether the path carries an id, whether a body is needed)
ROUTES: tuple[tuple[str, str, str, bool, bool], ...] = (
    ("order", "POST", "/api/orders", False, True),
    ("payment", "PUT", r"/api/invoices/([0-9]+)/payment", True, True),
    ("inventory_upsert", "POST", "/api/inventory", False, True),
    ("inventory_update", "PUT", r"/api/inventory/([0-9]+)", True, True),
    ("inventory_delete", "DELETE", r"/api/inventory/([0-9]+)", True, False),
    ("medicine_add", "POST", "/api/medicines", False, True),
    ("medicine_delete", "DELETE", r"/api/medicines/([0-9]+)", True, False),
    ("registration", "POST", "/auth/register", False, True),
    ("login", "POST", "/auth/login", False, True),
    ("profile_change", "PUT", "/api/profile", False, True),
    ("medicine_lookup", "GET", r"/api/medicines/([0-9]+)", True, False),
    ("invoice_lookup", "GET", r"/api/invoices/([0-9]+)", True, False),
)

KINDS = tuple(r[0] for r in ROUTES)
BODY_KINDS = tuple(r[0] for r in ROUTES if r[4])
ID_KINDS = tuple(r[0] for r in ROUTES if r[3])

# Body fields per kind, as the application names them.
FEED_FIELDS: dict[str, tuple[str, ...]] = {
    "order": ("PharmacyID", "SupplierID", "TotalAmount", "redeemedPoints", "items"),
    "payment": ("paymentStatus", "paymentMethod"),
    "inventory_upsert": (
        "MedicineID", "MedicineName", "Category", "CurrentStock", "ExpiryDate", "SupplierID", "Price",
    ),
    "inventory_update": (
        "MedicineID", "MedicineName", "Category", "CurrentStock", "ExpiryDate", "SupplierID", "Price",
    ),
    "medicine_add": ("ID", "Name", "Description", "CompanyID", "ProductionDate", "ExpiryDate", "Price"),
    "registration": ("username", "email", "fullName", "role", "address", "phone"),
    "login": ("email",),
    "profile_change": (
        "fullName", "email", "address", "phone", "socialMedia", "website", "deliveryService",
        "licenseNumber", "operatingHours", "establishedDate",
    ),
}

# Types of the body fields that are no plain text.
FIELD_TYPES = {
    "PharmacyID": "bigint",
    "SupplierID": "bigint",
    "MedicineID": "bigint",
    "ID": "bigint",
    "CompanyID": "bigint",
    "CurrentStock": "bigint",
    "redeemedPoints": "bigint",
    "TotalAmount": "decimal(20,4)",
    "Price": "decimal(20,4)",
    "ExpiryDate": "date",
    "ProductionDate": "date",
    "establishedDate": "date",
}
# Why a value has no place in a column of its type.
UNREADABLE = {"bigint": "not_an_integer", "decimal(20,4)": "not_a_number", "date": "not_a_date"}

_ROUTE_BY_KIND = {r[0]: r for r in ROUTES}

JSON_TYPE = "application/json"
FORM_TYPE = "application/x-www-form-urlencoded"

# A URL-encoded body: key=value pairs joined by '&'.
_FORM_PATTERN = r"^[^&=]+=[^&=]*(&[^&=]+=[^&=]*)*\z"


# Key of the object that must follow a JSON body when it is read.
_LAST = "end of the body"


def route_predicate(kind: str) -> Column:
    _, method, pattern, has_id, _ = _ROUTE_BY_KIND[kind]
    method_ok = F.col("method") == method
    if not has_id:
        return method_ok & (F.col("path") == pattern)
    prefix = pattern.split("(")[0]
    return method_ok & F.col("path").startswith(prefix) & F.col("path").rlike(f"^{pattern}\\z")


def route_kind() -> Column:
    """The request kind from method and exact path; ``other`` when no route matches."""
    expr = None
    for kind, *_ in ROUTES:
        cond = route_predicate(kind)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr.otherwise(F.lit("other"))


def route_target_id() -> Column:
    """The numeric id in the path of id-carrying routes, else null."""
    ids = F.regexp_extract(F.col("path"), r"^/[a-z]+/[a-z]+/([0-9]+)(/payment)?\z", 1)
    return F.when(ids != "", ids.try_cast("bigint"))


def of_kinds(requests: DataFrame, *kinds: str) -> DataFrame:
    """Requests of the given kinds, each request once (redelivered copies dropped)."""
    cond = reduce(lambda a, b: a | b, (route_predicate(k) for k in kinds))
    return requests.filter(cond).dropDuplicates(["request_id"])


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Each request once; redelivered copies are identical, so any copy will do."""
    return requests.dropDuplicates(["request_id"])


def _json_map(body: Column) -> Column:
    """A JSON object as a map; null for anything else, such as several objects or one with text after it.

    The parser stops after the first value, so the body is read as the first of two elements of an array, and
    the second must be where it belongs.
    """
    values = F.from_json(F.concat(F.lit("["), body, F.lit(f',{{"{_LAST}":""}}]')), "array<map<string,string>>")

    def only(found: Column) -> Column:
        return F.when((F.size(found) == 2) & F.map_contains_key(F.get(found, 1), _LAST), F.get(found, 0))

    # As the argument of a function over an array, the value is parsed once, not at each use.
    return F.get(F.transform(F.array(values), only), 0)


def _form_map(body: Column) -> Column:
    """A URL-encoded body as a map; the last value of a repeated key wins.

    Null when the text is not key=value pairs joined by '&' or a part does not
    URL-decode.
    """
    pairs = F.transform(
        F.split(body, "&"),
        lambda p: F.struct(
            F.try_url_decode(F.substring_index(p, "=", 1)).alias("k"),
            F.try_url_decode(F.substring(p, F.instr(p, "=") + 1, 1 << 30)).alias("v"),
        ),
    )

    def as_map(found: Column) -> Column:
        keys = F.array_distinct(F.transform(found, lambda e: e["k"]))
        values = F.transform(keys, lambda k: F.element_at(F.filter(found, lambda e: e["k"] == k), -1)["v"])
        decoded_ok = F.forall(found, lambda e: e["k"].isNotNull() & e["v"].isNotNull())
        return F.when(decoded_ok, F.map_from_arrays(keys, values))

    # As the argument of a function over an array, the pairs are decoded once, not once per key.
    return F.when(body.rlike(_FORM_PATTERN), F.get(F.transform(F.array(pairs), as_map), 0))


def body_map(content_type: str | Column = "content_type", body: str | Column = "body") -> Column:
    """Parse a request body to ``map<string,string>`` (JSON object or form); null if unreadable.

    The declared content type decides the format. JSON values that are not
    strings keep their JSON text (numbers, arrays).
    """
    ct = F.col(content_type) if isinstance(content_type, str) else content_type
    b = F.col(body) if isinstance(body, str) else body
    ct_base = F.lower(F.trim(F.substring_index(ct, ";", 1)))
    # Without a content type the body is read as JSON when it looks like an object, else as a form.
    looks_json = F.ltrim(b).startswith("{")
    return (
        F.when(ct_base == JSON_TYPE, _json_map(b))
        .when(ct_base == FORM_TYPE, _form_map(b))
        .when(ct.isNull() & looks_json, _json_map(b))
        .when(ct.isNull(), _form_map(b))
    )


def field(name: str, fields: str = "fields") -> Column:
    """A body field by its exact name; null when absent."""
    return F.try_element_at(F.col(fields), F.lit(name))


def body_reject_reason(kind: Column, body: Column, fields: Column) -> Column:
    """missing_body / malformed_body for kinds that need a body, else null."""
    needs_body = kind.isin(*BODY_KINDS)
    return (
        F.when(needs_body & body.isNull(), F.lit("missing_body"))
        .when(needs_body & fields.isNull(), F.lit("malformed_body"))
    )


def parse(requests: DataFrame) -> DataFrame:
    """Add ``kind``, ``target_id``, ``fields`` (parsed body) and ``reject_reason``."""
    out = requests.withColumns(
        {
            "kind": route_kind(),
            "fields": body_map(),
        }
    )
    out = out.withColumn(
        "target_id", F.when(F.col("kind").isin(*ID_KINDS), route_target_id())
    )
    return out.withColumn(
        "reject_reason", body_reject_reason(F.col("kind"), F.col("body"), F.col("fields"))
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct request: its kind, path id and whether the body is usable."""
    parsed = parse(distinct_requests(requests))
    return parsed.select(
        "request_id",
        "seq",
        "ts",
        "user_id",
        "kind",
        "target_id",
        F.col("reject_reason").isNull().alias("body_ok"),
        "reject_reason",
    )


def kind_feed(requests: DataFrame, kind: str) -> DataFrame:
    """Typed feed for one request kind: the envelope, one column per body field, and ``unreadable`` values.

    A value that can't be read as its column's type is null there and listed in ``unreadable`` with its field,
    text and reason; blank and absent values are just null. Rows whose body is missing or unreadable are left
    out; see ``quarantine``.
    """
    parsed = parse(of_kinds(requests, kind)).filter(F.col("reject_reason").isNull())
    cols = [F.col(c) for c in ("request_id", "seq", "ts", "user_id", "target_id")]
    problems = []
    for name in FEED_FIELDS.get(kind, ()):
        text, to = field(name), FIELD_TYPES.get(name)
        if to is None:
            cols.append(text.alias(name))
            continue
        value = iso_date(text) if to == "date" else F.trim(text).try_cast(to)
        cols.append(value.alias(name))
        problem = F.struct(F.lit(name).alias("field"), text.alias("value"), F.lit(UNREADABLE[to]).alias("reason"))
        problems.append(F.when(value.isNull() & (F.trim(text) != ""), problem))
    none = F.array().cast("array<struct<field: string, value: string, reason: string>>")
    unreadable = F.array_compact(F.array(*problems)) if problems else none
    return parsed.select(*cols, unreadable.alias("unreadable"))


def quarantine(requests: DataFrame) -> DataFrame:
    """Requests whose body cannot be used, with the reason, kept for inspection."""
    parsed = parse(distinct_requests(requests))
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        "request_id", "seq", "ts", "user_id", "kind", "path", "content_type", "body", "reject_reason"
    )
