"""Valuations from the text files of agencies that each write them in their own way."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions.ids import whole_number
from matchday.schema import SPECS, VALUE_DATE_FORMAT
from matchday.sources.csv import number_text, record_fields, text_records

# How agencies write dates, the likelier form first where a file could be read in two.
DATE_FORMS = (VALUE_DATE_FORMAT, "yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy")

FIELDS = ("player_id", "market_value_date", "market_value")


def with_dates(rows: DataFrame, source: str, text: str, name: str = "date",
               forms: Sequence[str] = DATE_FORMS) -> DataFrame:
    """Add ``name``: the dates of each source read in one form, the one that reads most of them.

    ``03/04/2021`` thus means the same day throughout a source. On a tie the form
    listed first is taken; text that is no real date in it gives NULL.
    """
    def read(form: str) -> Column:
        return F.try_to_date(text, form)

    counts = [F.struct(F.count(read(form)).alias("n"), F.lit(-i).alias("form")) for i, form in enumerate(forms)]
    best = rows.groupBy(source).agg(F.greatest(*counts)["form"].alias("_form"))
    date = F.coalesce(*[F.when(F.col("_form") == -i, read(form)) for i, form in enumerate(forms)])
    return rows.join(best, source).withColumn(name, date).drop("_form")


def read_valuation_files(files: DataFrame) -> DataFrame:
    """Every row of the files' texts, typed, with the ``reason`` if it cannot be used.

    ``files`` has ``file_id`` and ``content``: CSV with a header that names ``player_id``,
    ``market_value_date`` and ``market_value`` in any order, whatever its case and outer
    spaces. Returned are ``file_id, place`` (in the file), the three typed fields,
    ``reason`` and the ``fields`` as written. A file is cut into records where it lies; the
    records of a long one are then parsed by many tasks.
    """
    records = files.select("file_id", text_records("content").alias("records")).select(
        "file_id", F.transform(record_fields(F.get("records", F.lit(0))), lambda f: F.lower(F.trim(f))).alias("names"),
        F.posexplode("records").alias("place", "record")).where("place > 0")
    rows = records.repartition("file_id", "place").withColumn("fields", record_fields("record"))
    texts = rows.select("file_id", "place", "fields", *[
        F.get("fields", (F.array_position("names", name) - 1).cast("int")).alias(name) for name in FIELDS])
    dated = with_dates(texts, "file_id", "market_value_date")
    typed = {"player_id": whole_number("player_id"), "market_value_date": F.col("date"),
             "market_value": number_text(F.col("market_value")).try_cast(
                 SPECS["market_value"].typed["market_value"].dataType)}
    reason = F.coalesce(*[F.when(value.isNull(), F.lit(f"invalid:{name}")) for name, value in typed.items()])
    return dated.select("file_id", "place", *[value.alias(name) for name, value in typed.items()],
                        reason.alias("reason"), "fields")


def first_valuations(rows: DataFrame) -> DataFrame:
    """One valuation per player and day: of the usable rows the first, by file and then by place."""
    first = F.min_by(F.struct("market_value", "file_id"), F.struct("file_id", "place")).alias("first")
    return (rows.where(F.col("reason").isNull()).groupBy("player_id", "market_value_date").agg(first)
            .select("player_id", "market_value_date", "first.*"))
