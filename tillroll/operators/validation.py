"""Row rules for raw invoice lines.

``validate_lines`` turns a frame of raw text lines into one wide frame that
holds the cleaned values, the typed values, one reason per field and the
joined ``error`` string. It is a single narrow projection: Spark evaluates all
rules in one generated-code stage, with no Python per row and no shuffle.
Every other function here selects a view of that frame.

Error codes are ``Field:reason``, at most one per field, joined by ``;`` in
field order. An empty ``error`` means the line is valid.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import cleaning as C
from tillroll.functions import money as M
from tillroll.functions import parsing as P
from tillroll.schema import RAW_FIELDS, REQUIRED_FIELDS

# Fields that are rejected when missing; Quantity and UnitPrice have own rules.
NOT_NULL_FIELDS = ("InvoiceNo", "StockCode", "InvoiceDate", "Country")

# Warehouse column widths, in characters.
KEY_WIDTH = 20
COUNTRY_WIDTH = 100

# Where each raw field's cleaned text lives in the validated frame.
TEXT_COLUMN = {
    "InvoiceNo": "invoice_no", "StockCode": "stock_code", "Description": "description",
    "Quantity": "quantity_text", "InvoiceDate": "date_text", "UnitPrice": "price_text",
    "CustomerID": "customer_id", "Country": "country",
}


@dataclass(frozen=True)
class FieldRule:
    """A caller's extra clean-up step and/or constraint for one raw field.

    ``clean`` maps the field's cleaned text to new text before the built-in
    checks run. ``check`` returns a boolean Column that is true when the value
    is acceptable; a false or null result adds ``Field:reason`` unless a
    built-in rule already failed that field. Both are Column functions, so
    custom rules stay in generated code.
    """

    field: str
    reason: str = "invalid"
    clean: Callable[[Column], Column] | None = None
    check: Callable[[Column], Column] | None = None

    def __post_init__(self):
        if self.field not in RAW_FIELDS:
            raise ValueError(f"unknown field {self.field!r}")


def prepare_raw(raw: DataFrame) -> DataFrame:
    """Check the input has every required field; a missing Description is null."""
    return C.ensure_columns(raw, ("src_order",) + REQUIRED_FIELDS, optional=("Description",))


def _raw(field: str) -> Column:
    return F.col("raw").getField(field)


def validate_lines(raw: DataFrame, rules: Sequence[FieldRule] = ()) -> DataFrame:
    """Clean, parse and judge every raw line; no line is removed.

    The eight raw fields move into one struct column ``raw``, untouched. Spark
    resolves column names case-insensitively, so ``Country`` and the cleaned
    ``country`` could not live side by side as top-level columns.
    """
    raw = prepare_raw(raw)
    others = [c for c in raw.columns if c not in RAW_FIELDS]
    df = raw.select(*others, F.struct(*[F.col(f) for f in RAW_FIELDS]).alias("raw"),
                    C.white_space_in(*[F.col(f) for f in RAW_FIELDS]).alias("_white_space"))
    white_space = F.col("_white_space")
    df = df.withColumns({
        "invoice_no": C.clean_text(_raw("InvoiceNo"), white_space),
        "stock_code": C.upper_key(_raw("StockCode"), white_space),
        "description": C.clean_text(_raw("Description"), white_space),
        "quantity_text": C.clean_text(_raw("Quantity"), white_space),
        "date_text": C.clean_text(_raw("InvoiceDate"), white_space),
        "price_text": C.clean_text(_raw("UnitPrice"), white_space),
        "customer_id": C.customer_key(_raw("CustomerID"), white_space),
        "country": C.clean_text(_raw("Country"), white_space),
    })
    for rule in rules:
        if rule.clean is not None:
            name = TEXT_COLUMN[rule.field]
            df = df.withColumn(name, rule.clean(F.col(name)))

    q, d, p = F.col("quantity_text"), F.col("date_text"), F.col("price_text")
    df = df.withColumns({
        "quantity_num": P.quantity_number(q),
        "invoice_ts": P.invoice_timestamp(d),
        "price_num": P.price_number(p),
    })
    df = df.withColumns({
        "quantity_reason": P.quantity_reason(q, F.col("quantity_num")),
        "date_reason": P.date_reason(d, F.col("invoice_ts")),
        "price_reason": P.price_reason(p, F.col("price_num")),
        "line_total": M.line_total(F.col("quantity_num"), F.col("price_num")),
    })
    # Both columns below read the flags, which are worked out once. Small rules matter: the JVM
    # doesn't compile a generated method of more than 8,000 bytes, and interprets it for every line.
    flags = _storage_flags()
    df = df.withColumns({"quantity": F.when(F.col("quantity_reason") == "ok", P.quantity_int(F.col("quantity_num")))}
                        | {_flag(code): flag for code, flag in flags.items()})
    df = df.withColumns({"violations": _storage_violations(), "error": _error_string(rules)})
    return df.drop("_white_space", *map(_flag, flags))


def _too_long(name: str, width: int) -> Column:
    return F.char_length(F.col(name)) > width


def _flag(code: str) -> str:
    """The column that says whether a storage-limit code applies to a line."""
    return "_" + code.replace(":", "_")


def _storage_flags() -> dict[str, Column]:
    """Boolean column per storage-limit code, in field order."""
    return {
        "InvoiceNo:too_long": _too_long("invoice_no", KEY_WIDTH),
        "StockCode:too_long": _too_long("stock_code", KEY_WIDTH),
        "UnitPrice:out_of_range": P.exceeds_money(F.col("price_num")) | P.exceeds_money(F.col("line_total")),
        "CustomerID:too_long": _too_long("customer_id", KEY_WIDTH),
        "Country:too_long": _too_long("country", COUNTRY_WIDTH),
    }


def _storage_violations() -> Column:
    """Codes for values that would not fit the warehouse columns, in field order."""
    none = F.array().cast("array<string>")
    return F.concat(*[F.when(F.col(_flag(code)), F.array(F.lit(code))).otherwise(none) for code in _storage_flags()])


def _field_code(field: str, rules: Sequence[FieldRule]) -> Column:
    """The one code of a field: built-in reason, then storage limit, then custom rule."""
    text = F.col(TEXT_COLUMN[field])
    parts = []
    if field in ("InvoiceNo", "StockCode", "Country"):
        parts.append(F.when(text.isNull(), F.lit("missing")))
    elif field == "Quantity":
        parts.append(F.nullif(F.col("quantity_reason"), F.lit("ok")))
    elif field == "InvoiceDate":
        parts.append(F.nullif(F.col("date_reason"), F.lit("ok")))
    elif field == "UnitPrice":
        parts.append(F.nullif(F.col("price_reason"), F.lit("ok")))
    limit = "out_of_range" if field == "UnitPrice" else "too_long"
    if field in ("InvoiceNo", "StockCode", "UnitPrice", "CustomerID", "Country"):
        parts.append(F.when(F.col(_flag(f"{field}:{limit}")), F.lit(limit)))
    for rule in rules:
        if rule.field == field and rule.check is not None:
            parts.append(F.when(~F.coalesce(rule.check(text), F.lit(False)), F.lit(rule.reason)))
    if not parts:
        return F.lit(None).cast("string")
    reason = parts[0] if len(parts) == 1 else F.coalesce(*parts)
    # concat is null when the reason is null, so a passing field adds nothing.
    return F.concat(F.lit(f"{field}:"), reason)


def _error_string(rules: Sequence[FieldRule]) -> Column:
    return F.concat_ws(";", *[_field_code(f, rules) for f in RAW_FIELDS])


def is_valid() -> Column:
    return F.col("error") == ""


# Views of the validated frame, one per rule.

def missing_to_null(raw: DataFrame) -> DataFrame:
    raw = prepare_raw(raw)
    return raw.select("src_order", *[C.missing_to_null(F.col(f)).alias(f) for f in RAW_FIELDS])


def strip_strings(raw: DataFrame) -> DataFrame:
    v = validate_lines(raw)
    return v.select("src_order", "invoice_no", "description", "country")


def upper_keys(raw: DataFrame) -> DataFrame:
    raw = prepare_raw(raw)
    return raw.select("src_order", C.upper_key(F.col("StockCode")).alias("stock_code"),
                      C.upper_key(F.col("CustomerID")).alias("customer_key"))


def guest_customer(raw: DataFrame) -> DataFrame:
    raw = prepare_raw(raw)
    return raw.select("src_order", C.customer_key(F.col("CustomerID")).alias("customer_id"))


def parse_invoice_date(raw: DataFrame) -> DataFrame:
    v = validate_lines(raw)
    return v.select("src_order", "invoice_ts", F.col("date_reason").alias("date_status"))


def check_required(raw: DataFrame) -> DataFrame:
    raw = prepare_raw(raw)
    none = F.array().cast("array<string>")
    listed = [F.when(C.missing_to_null(F.col(f)).isNull(), F.array(F.lit(f))).otherwise(none)
              for f in NOT_NULL_FIELDS]
    return raw.select("src_order", F.concat(*listed).alias("missing"))


def check_quantity(raw: DataFrame) -> DataFrame:
    v = validate_lines(raw)
    return v.select("src_order", "quantity", F.col("quantity_reason").alias("reason"))


def check_unit_price(raw: DataFrame) -> DataFrame:
    v = validate_lines(raw)
    return v.select("src_order", F.col("price_num").alias("price"), F.col("price_reason").alias("reason"))


def check_storage_limits(raw: DataFrame) -> DataFrame:
    v = validate_lines(raw)
    return v.where(F.size("violations") > 0).select("src_order", "violations")


CLEAN_COLUMNS = ("src_order", "invoice_no", "stock_code", "description", "quantity_num",
                 "invoice_ts", "price_num", "customer_id", "country")


def clean_lines(raw: DataFrame) -> DataFrame:
    return validate_lines(raw).select(*CLEAN_COLUMNS)


def validate_rows(raw: DataFrame, rules: Sequence[FieldRule] = ()) -> DataFrame:
    return validate_lines(raw, rules).select("src_order", "error")


TYPED_COLUMNS = {
    "invoice_no": "invoice_no", "stock_code": "stock_code", "description": "description",
    "quantity": "quantity", "invoice_date": "invoice_ts", "unit_price": "price_num",
    "customer_id": "customer_id", "country": "country",
}


def split_valid(validated: DataFrame) -> DataFrame:
    """One row per line with its status; typed fields only on valid lines."""
    valid = is_valid()
    return validated.select(
        "src_order",
        F.when(valid, "valid").otherwise("rejected").alias("status"),
        *[F.when(valid, F.col(src)).alias(name) for name, src in TYPED_COLUMNS.items()])


def valid_lines(validated: DataFrame) -> DataFrame:
    """The valid lines with the eight typed fields and the line total.

    Pass lines staged by ``tillroll.plans.load.stage_lines``: over the live
    rule expressions, Catalyst pushes this filter below the rules and inlines
    each rule once per reference, which multiplies the work per line.
    """
    return validated.where(is_valid()).select(
        "src_order", *[F.col(src).alias(name) for name, src in TYPED_COLUMNS.items()], "line_total")


def quarantine_records(validated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rejected lines as (row, error, data): position, codes, untouched raw values as JSON.

    Like ``valid_lines``, this filters on ``error``; pass staged lines.
    """
    payload = F.to_json(F.col("raw"), {"ignoreNullFields": "false"})
    return validated.where(~is_valid()).select(
        *keep, F.col("src_order").alias("row"), "error", payload.alias("data"))


def validation_counts(validated: DataFrame) -> DataFrame:
    return validated.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(is_valid()).alias("valid_lines"),
        F.count_if(~is_valid()).alias("rejected_lines"))


def quality_percentage(validated: DataFrame) -> DataFrame:
    counts = validated.agg(F.count_if(is_valid()).alias("valid_lines"),
                           F.count_if(~is_valid()).alias("rejected_lines"))
    quality = M.percent(F.col("valid_lines"), F.col("valid_lines") + F.col("rejected_lines"))
    return counts.select("valid_lines", "rejected_lines", quality.alias("data_quality_percentage"))
