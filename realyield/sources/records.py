"""Field definitions, parsing and validation for the records in feed responses.

An invalid record is reported with its first failing field and does not affect the other records in its response.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from realyield import schemas
from realyield.functions.json_values import (
    element_json,
    extract_number_text,
    parse_date,
    text_value,
    encoding_safe_elements,
)
from realyield.sources.responses import (
    DEPOSITS,
    FAILED_OUTCOMES,
    FUNDS,
    FX_HISTORY,
    FX_SPOT,
    INFLATION,
    with_outcome,
)


class InvalidRecordError(ValueError):
    """Raised in strict mode when a batch contains an invalid record."""


def _is_missing(raw: Column) -> Column:
    return raw.isNull() | F.is_variant_null(raw)


@dataclass(frozen=True)
class TextField:
    """A JSON string within its column's length limit. `if_absent` replaces a missing field, but not an explicit null."""

    name: str
    column: str
    optional: bool = False
    if_absent: str | None = None
    read_as = "variant"

    def value(self, raw: Column, encoding_safe_element: Column) -> Column:
        text = text_value(raw, self.name, encoding_safe_element)
        return (
            text
            if self.if_absent is None
            else F.when(raw.isNull(), self.if_absent).otherwise(text)
        )

    def is_valid(self, raw: Column, value: Column) -> Column:
        within_max_length = F.length(value) <= schemas.MAX_LENGTH[self.column]
        return (
            within_max_length | _is_missing(raw) if self.optional else within_max_length
        )


@dataclass(frozen=True)
class NumberField:
    """A JSON number, optionally quoted, that fits its decimal type after rounding. Its value is the exact text."""

    name: str
    column: str
    stored_as: DecimalType | None
    optional: bool = False
    positive: bool = False
    read_as = "variant"

    def value(self, raw: Column, encoding_safe_element: Column) -> Column:
        return extract_number_text(F.to_json(raw))

    def is_valid(self, raw: Column, value: Column) -> Column:
        if self.stored_as is None:
            return F.lit(True)
        rounded = value.try_cast(self.stored_as)
        in_range = rounded > 0 if self.positive else rounded.isNotNull()
        return in_range | _is_missing(raw) if self.optional else in_range


@dataclass(frozen=True)
class DateField:
    """A valid calendar date in ``yyyy-MM-dd`` format."""

    name: str
    column: str
    read_as = "string"

    def value(self, raw: Column, encoding_safe_element: Column) -> Column:
        return parse_date(raw)

    def is_valid(self, raw: Column, value: Column) -> Column:
        return value.isNotNull()


_DATE_FIELD = DateField("fecha", "day")
_BID_FIELD = NumberField("compra", "bid", schemas.QUOTE)
_ASK_FIELD = NumberField("venta", "ask", schemas.QUOTE)

# Each feed's fields under their source names, in validation order.
# AUM is informational only, so an invalid value never rejects a fund's price.
FEED_FIELDS = {
    FUNDS: (
        TextField("fondo", "fund"),
        NumberField("vcp", "nav", schemas.NAV, positive=True),
        TextField("horizonte", "horizon", optional=True),
        NumberField("patrimonio", "aum", stored_as=None),
    ),
    FX_HISTORY: (_DATE_FIELD, _BID_FIELD, _ASK_FIELD),
    FX_SPOT: (TextField("nombre", "fx_type"), _BID_FIELD, _ASK_FIELD),
    INFLATION: (_DATE_FIELD, NumberField("valor", "monthly_pct", schemas.MONTHLY_PCT)),
    DEPOSITS: (
        TextField("entidad", "bank", optional=True, if_absent="Desconocido"),
        NumberField("tnaClientes", "client_rate", schemas.DEPOSIT_RATE, optional=True),
        NumberField(
            "tnaNoClientes", "non_client_rate", schemas.DEPOSIT_RATE, optional=True
        ),
    ),
}

_RESPONSE_COLUMNS = ("payload_id", "source_id", "feed", "request_key", "fetched_at")


def _first_invalid_field(
    feed: str, raw: Column, get_value: Callable[[str], Column]
) -> Column:
    checks = {
        field.name: field.is_valid(raw[field.name], get_value(field.column))
        for field in FEED_FIELDS[feed]
    }
    if feed == FX_HISTORY:
        checks = {
            "request_key": F.length("request_key") <= schemas.MAX_LENGTH["fx_type"],
            **checks,
        }
    return F.coalesce(
        *(F.when(is_valid, None).otherwise(name) for name, is_valid in checks.items())
    )


def _with_elements(
    payloads_df: DataFrame,
    feeds: Sequence[str],
    fields: Sequence[TextField | NumberField | DateField],
) -> DataFrame:
    record_type = (
        f"struct<{', '.join(f'{field.name}: {field.read_as}' for field in fields)}>"
    )
    responses_df = with_outcome(
        payloads_df.where(F.col("feed").isin(*feeds)), record_type
    )
    # Re-parse text fields once per response. Doing so after the explode would copy the body for every record.
    text_fields = [field.name for field in fields if isinstance(field, TextField)]
    return responses_df.withColumn(
        "undamaged", encoding_safe_elements(F.col("parsed"), F.col("body"), text_fields)
    )


def parse_records(
    payloads_df: DataFrame, feeds: Sequence[str] = tuple(FEED_FIELDS)
) -> DataFrame:
    """Explode the responses of `feeds` into one row per array element, or a single row if a response has none.

    Rows contain the response identifiers, ``record_index`` and the feeds' columns. Failed responses and
    invalid records also have a ``problem`` and the offending ``content``. Duplicate responses are not
    removed here, because every consumer already groups by a key and does so on much smaller rows.
    """
    fields = list(dict.fromkeys(field for feed in feeds for field in FEED_FIELDS[feed]))
    values = {
        field.column: field.value(F.col(f"raw.{field.name}"), F.col("undamaged"))
        for field in fields
    }
    feed, outcome, parsed, index = map(
        F.col, ("feed", "outcome", "parsed", "record_index")
    )
    is_failed = outcome.isin(*FAILED_OUTCOMES)

    error_reason = F.when(outcome != "ok", F.when(is_failed, outcome)).when(
        F.isnull("raw"), "record"
    )
    for feed_name in feeds:
        error_reason = error_reason.when(
            feed == feed_name, _first_invalid_field(feed_name, F.col("raw"), F.col)
        )
    record_json = F.coalesce("undamaged.json", element_json(parsed, index))
    content = F.when(is_failed, F.col("body")).when(F.isnotnull("problem"), record_json)

    response_columns = (*_RESPONSE_COLUMNS, outcome, "body", parsed, "undamaged")
    return (
        _with_elements(payloads_df, feeds, fields)
        .select(
            *response_columns,
            F.posexplode_outer("elements").alias("record_index", "raw"),
        )
        .withColumn("undamaged", F.get("undamaged", index))
        .withColumns(values)
        # The generator blocks predicate pushdown. Spark would push later filters below a projection and parse twice.
        .select(
            *response_columns,
            index,
            F.inline(F.array(F.struct(*values, error_reason.alias("problem")))),
        )
        .select(*_RESPONSE_COLUMNS, index, *values, "problem", content.alias("content"))
    )


def get_valid_records(records_df: DataFrame, feed: str) -> DataFrame:
    """Return the records of `feed` that passed validation."""
    return records_df.where(
        (F.col("feed") == feed) & F.isnotnull("record_index") & F.isnull("problem")
    )


def get_first_row_per_response(records_df: DataFrame) -> DataFrame:
    """Return the first or only row of each response."""
    return records_df.where(F.isnull("record_index") | (F.col("record_index") == 0))


def group_records_by_response(payloads_df: DataFrame, feed: str) -> DataFrame:
    """Return one row per response of `feed`, with its valid records in the array column ``records``.

    This lets a streaming query compare the records within a response without keeping state.
    """

    def parse_if_valid(raw: Column, index: Column) -> Column:
        values = {
            field.column: field.value(raw[field.name], F.get("undamaged", index))
            for field in FEED_FIELDS[feed]
        }
        record = F.struct(
            index.alias("record_index"),
            *(value.alias(name) for name, value in values.items()),
        )
        return F.when(
            raw.isNotNull() & _first_invalid_field(feed, raw, values.get).isNull(),
            record,
        )

    records = F.array_compact(F.transform("elements", parse_if_valid)).alias("records")
    return _with_elements(payloads_df, [feed], FEED_FIELDS[feed]).select(
        *_RESPONSE_COLUMNS, records
    )


def get_quarantine_records(records_df: DataFrame) -> DataFrame:
    """Return failed responses and invalid records in the quarantine schema."""
    return records_df.where(F.isnotnull("problem")).selectExpr(
        "feed",
        "payload_id AS delivery_id",
        "fetched_at",
        "record_index",
        "problem AS reason",
        "content",
    )


def require_valid(records_df: DataFrame) -> None:
    """Raise `InvalidRecordError` if any record is invalid."""
    invalid_record = (
        get_quarantine_records(records_df).where(F.isnotnull("record_index")).first()
    )
    if invalid_record:
        raise InvalidRecordError(
            f"Record {invalid_record.record_index} of {invalid_record.feed} response {invalid_record.delivery_id} "
            f"is invalid ({invalid_record.reason}): {invalid_record.content}"
        )
