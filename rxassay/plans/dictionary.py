"""Jobs that build the drug name dictionary from stored pages.

The three steps exchange plain-text URL lists. A step accepts a user-supplied list and otherwise reads the output of
the previous step, running that step first if its output does not exist.
"""

from pyspark.sql import DataFrame, SparkSession

from rxassay.functions.sql import with_columns, project
from rxassay.operators import file_repair, pages
from rxassay.operators.matching import likely_matches, get_matchable_names
from rxassay.operators.pages import DRUG_FIELDS, Sites
from rxassay.operators.quantiles import FENCE_FACTOR
from rxassay.plans.zones import repair_zone
from rxassay.session import run_concurrently
from rxassay.settings import BATCH_LINES
from rxassay.sources.dictionaries import (
    LINE_KEY,
    RecordStore,
    read_dictionary,
    read_links,
    write_links,
)
from rxassay.sources.outputs import (
    get_current_version,
    resolve_output_root,
    list_published_versions,
    read_table,
    replace_table,
)
from rxassay.sources.tables import load, repartition_if_small

_INDEX_URLS_PATH = "dictionary/index_urls"
_DETAIL_URLS_PATH = "dictionary/detail_urls"
_RECORDS_PATH = "dictionary/records"

# Columns that record where a link was found. User-supplied lines default to an empty start URL.
_INDEX_ORIGIN_COLUMNS = {"start_url": "''", "link_no": "line_no"}
_DETAIL_ORIGIN_COLUMNS = {**_INDEX_ORIGIN_COLUMNS, "item_no": "0L"}


def _fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(load(spark, data_dir, "site_pages"), "fetch_id")


def _save_index_links(sites: Sites, root: str) -> DataFrame:
    return write_links(
        sites.index_links(),
        "link_url",
        list(_INDEX_ORIGIN_COLUMNS),
        f"{root}/{_INDEX_URLS_PATH}",
    )


def _save_detail_links(
    spark: SparkSession, sites: Sites, root: str, index_list: str | None = None
) -> DataFrame:
    if not index_list and not list_published_versions(
        spark, f"{root}/{_INDEX_URLS_PATH}"
    ):
        _save_index_links(sites, root)
    index_links = read_links(
        spark,
        index_list or get_current_version(spark, f"{root}/{_INDEX_URLS_PATH}"),
        link_url="url",
        **_INDEX_ORIGIN_COLUMNS,
    )
    write_tasks = [
        lambda: write_links(
            sites.detail_links(index_links),
            "detail_url",
            list(_DETAIL_ORIGIN_COLUMNS),
            f"{root}/{_DETAIL_URLS_PATH}",
        ),
        lambda: replace_table(
            sites.unusable_index_pages(index_links),
            f"{root}/dictionary/unusable_index_pages",
        ),
    ]
    return run_concurrently(spark, write_tasks)[0]


def _store_records(
    spark: SparkSession, sites: Sites, root: str, detail_list: str | None = None
) -> DataFrame:
    """Extract and append records for URL list lines not yet in the store. Return all lines with any stored record."""
    if not detail_list and not list_published_versions(
        spark, f"{root}/{_DETAIL_URLS_PATH}"
    ):
        _save_detail_links(spark, sites, root)
    path = detail_list or get_current_version(spark, f"{root}/{_DETAIL_URLS_PATH}")
    store = RecordStore(spark, f"{root}/{_RECORDS_PATH}")
    detail_links = with_columns(
        read_links(spark, path, **_DETAIL_ORIGIN_COLUMNS), detail_url="url"
    )

    def append_new_records() -> None:
        pending_links = detail_links.join(store.origins(), LINE_KEY, "anti")
        for batch in sites.record_batches(
            pending_links, f"(line_no - 1) div {BATCH_LINES.of(spark)}"
        ):
            store.append(batch)

    run_concurrently(
        spark,
        [
            append_new_records,
            lambda: replace_table(
                sites.failed_pages(detail_links), f"{root}/dictionary/failed_pages"
            ),
        ],
    )
    return detail_links.join(
        with_columns(store.origins(), is_stored="true"), LINE_KEY, "left"
    )


def _extract_drug_records(spark: SparkSession, data_dir: str) -> DataFrame:
    sites = Sites(_fetches(spark, data_dir))
    return sites.drug_records(sites.detail_links(sites.index_links()))


def collect_index_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Follow two levels of index navigation from each start page, and write the list of index URLs."""
    return _save_index_links(
        Sites(_fetches(spark, data_dir)), resolve_output_root(spark, output_dir)
    )


def collect_detail_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_list: str | None = None,
) -> DataFrame:
    """Extract the entries of each listed index page, write the list of detail URLs and report unusable pages."""
    return _save_detail_links(
        spark,
        Sites(_fetches(spark, data_dir)),
        resolve_output_root(spark, output_dir),
        index_list,
    )


def build_drug_dictionary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    detail_list: str | None = None,
) -> DataFrame:
    """Extract name, generic name and class from each listed detail page, and append them to the record store."""
    results_df = _store_records(
        spark,
        Sites(_fetches(spark, data_dir)),
        resolve_output_root(spark, output_dir),
        detail_list,
    )
    return project(
        results_df.where("is_stored"),
        *_DETAIL_ORIGIN_COLUMNS,
        "detail_url",
        *DRUG_FIELDS,
    )


def records_from_list(
    pages_df: DataFrame, url_list_path: str, root: str, is_detail_list: bool = False
) -> DataFrame:
    """Populate the record store from a user-supplied index or detail URL list, and return each detail line's status."""
    spark = pages_df.sparkSession
    sites = Sites(repartition_if_small(pages_df, "fetch_id"))
    if not is_detail_list:
        _save_detail_links(spark, sites, root, url_list_path)
    results_df = _store_records(
        spark, sites, root, url_list_path if is_detail_list else None
    )
    return project(
        results_df,
        "line_no",
        "detail_url",
        "if(is_stored, 'extracted', 'failed') AS status",
        *DRUG_FIELDS,
    )


def repair_from_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lower: float = FENCE_FACTOR,
    upper: float = FENCE_FACTOR,
) -> DataFrame:
    """Extend the saved dictionary from the stored pages, repair the raw zone with it, and report each name's source."""
    root = resolve_output_root(spark, output_dir)
    store = RecordStore(spark, f"{root}/{_RECORDS_PATH}")
    store.start_with(load(spark, data_dir, "drug_dictionary"))
    build_drug_dictionary(spark, data_dir, root)
    seed_count = store.origins().where("url IS NULL").count()
    repaired = repair_zone(
        read_dictionary(spark, store.folder), data_dir, root, lower, upper
    )
    source_expr = f"CASE WHEN entry_no <= {seed_count} THEN 'saved' WHEN entry_no > {seed_count} THEN 'pages' ELSE 'none' END"
    return with_columns(
        file_repair.repaired_names(repaired), name_source=source_expr
    ).drop("entry_no")


def merge_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge records from the stored pages into the dictionary, which is seeded from ``drug_dictionary``."""
    output_path = f"{resolve_output_root(spark, output_dir)}/dictionary/entries"
    existing_df = (
        read_table(spark, output_path)
        if list_published_versions(spark, output_path)
        else load(spark, data_dir, "drug_dictionary")
    )
    return replace_table(
        pages.merge_dictionary(existing_df, _extract_drug_records(spark, data_dir)),
        output_path,
    ).drop("entry_no")


def crawl_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow links from the start pages to any depth, to find stored pages that the index crawl cannot reach."""
    return pages.compute_crawl_depths(_fetches(spark, data_dir))


def approx_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match encounter drug names against the growing dictionary built from the pages. May miss a few matches."""
    dictionary = project(
        _extract_drug_records(spark, data_dir),
        "xxhash64(drug_name) AS entry_no",
        "drug_name",
    )
    names = project(load(spark, data_dir, "encounters"), name="drug_name")
    matches = likely_matches(names, dictionary)
    return project(
        get_matchable_names(names).join(matches, "name", "left"),
        "name AS drug_name",
        "matched_name",
        "score",
    )
