"""Quarantine malformed pages so that jobs can skip them while retaining them for inspection."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintape.functions.symbols import is_venue
from twintape.settings import Venue
from twintape.sources.pages import check_pages, read_pages, with_records
from twintape.storage.scratch import materialize_all, resolve_output_folder
from twintape.storage.table import Table, by_value


class MalformedPageError(ValueError):
    """Raised when a job in strict mode encounters a malformed page."""


def get_quarantine_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the quarantine table under `output_dir`, with columns kind, page_id, venue, status and body."""
    return Table(spark, f"{output_dir}/quarantine", by_value("kind"))


def quarantine_malformed_pages(
    checked_pages: Sequence[DataFrame], output_dir: str, strict: bool = False
) -> None:
    """Insert the malformed pages from `checked_pages` into the quarantine table, skipping any already there.

    In strict mode, raise `MalformedPageError` for the first malformed page after the insert.
    """
    malformed_by_kind = (
        pages.filter(F.isnull("records")).select(
            "kind", "page_id", "venue", "status", "body"
        )
        for pages in checked_pages
    )
    malformed = reduce(DataFrame.union, malformed_by_kind)
    get_quarantine_table(malformed.sparkSession, output_dir).insert_new(
        malformed, ["kind", "page_id"]
    )
    if strict and (page := malformed.drop("body").orderBy("kind", "page_id").first()):
        raise MalformedPageError(
            f"{page.kind} page {page.page_id} from {page.venue!r}: {page.status}"
        )


def read_validated_pages(
    spark: SparkSession,
    data_dir: str,
    kinds: Sequence[str],
    output_dir: str | None,
    strict: bool,
    venue: Venue | None = None,
) -> list[DataFrame]:
    """Read the raw pages of each kind, optionally filtered by venue, and copy malformed ones to quarantine.

    The parsed pages are materialized so that validation and downstream steps do not reparse the bodies.
    """
    page_dfs = [read_pages(spark, data_dir, kind) for kind in kinds]
    if venue:
        page_dfs = [pages.filter(is_venue(venue)) for pages in page_dfs]
    page_dfs = materialize_all(*map(with_records, page_dfs, kinds))
    quarantine_malformed_pages(
        list(map(check_pages, page_dfs, kinds)),
        resolve_output_folder(spark, output_dir),
        strict,
    )
    return page_dfs
