"""Ready-made jobs over a folder of line tables.

Each function takes a session and ``tables_dir``, the folder holding the
line tables (``review_lines``, ``checkin_lines``, ``business_lines``) and
the column declaration (``declared_columns``), all as Parquet. Jobs that
write tables write them into a fresh warehouse under the cluster's shared
folder (``spark.checkpoint.dir``) and return what the tables hold after the
run. Optional parameters (folder names, ``k``) default to values derived
from the data by Spark, such as the earliest delivery folder.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.datasets import BUSINESS, CHECKIN, REVIEW, Dataset, read_declared
from flatload.operators import flatten as flat
from flatload.operators.conform import conform_to_schema as conform_records
from flatload.operators.parse import LOADABLE, parse_json_records as parse_records
from flatload.operators.parse import with_string_record
from flatload.plans import affinity, analytics, audience, audits, duplicates, erasure, growth, influence, loads, nearby, snapshots, timeline, totals
from flatload.session import ensure_importable, scratch_path
from flatload.sources.lines import LineTables
from flatload.sources.tables import TableStore

LINE_TABLES = {REVIEW: "review_lines", CHECKIN: "checkin_lines", BUSINESS: "business_lines"}
KEYS = {REVIEW: "review_id", CHECKIN: "business_id", BUSINESS: "business_id"}


def open_tables(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> tuple[LineTables, dict[str, Dataset]]:
    """The line tables and the dataset declarations of ``tables_dir``.

    Files that an erasure has rewritten in ``store`` take the place of the delivered ones.
    """
    ensure_importable(spark)
    base = tables_dir.rstrip("/")
    source = LineTables.from_folder(spark, base, LINE_TABLES)
    datasets = read_declared(spark.read.parquet(f"{base}/declared_columns.parquet"))
    if store is not None:
        for dataset in datasets.values():
            source = erasure.what_is_left(store, source, dataset)
    return source, datasets


def new_warehouse(spark: SparkSession, database: str | None = None) -> TableStore:
    """The tables of a catalog database, a new one by default, with their files under the shared folder."""
    return TableStore(spark, scratch_path(spark, "warehouse"), database)


def delivered_folders(source: LineTables, dataset: Dataset) -> list[str]:
    """Names of the folders that hold ``dataset``'s file, in name order."""
    rows = source.lines(dataset).select("folder").distinct().orderBy("folder").collect()
    return [r["folder"] for r in rows]


def clean_folders(source: LineTables, datasets: dict[str, Dataset], names: Sequence[str]) -> list[str]:
    """Folders holding every named dataset's file with no bad line in any."""
    chosen = {n: datasets[n] for n in names}
    present = None
    for d in chosen.values():
        folders = source.lines(d).select("folder").distinct()
        present = folders if present is None else present.join(folders, "folder")
    bad = audits.validate_folder(source, chosen).select("folder").distinct()
    rows = present.join(bad, "folder", "left_anti").orderBy("folder").collect()
    return [r["folder"] for r in rows]


def _earliest(source: LineTables, dataset: Dataset) -> str:
    folders = delivered_folders(source, dataset)
    if not folders:
        raise ValueError(f"no delivery of {dataset.file_name}")
    return folders[0]


# -- audits ------------------------------------------------------------------

def validate_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that would fail a load, with its reason."""
    source, datasets = open_tables(spark, tables_dir)
    return audits.validate_folder(source, datasets)


def load_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder and dataset: lines, bad lines by reason, and whether it loads."""
    source, datasets = open_tables(spark, tables_dir)
    return audits.load_readiness(source, datasets)


def undeclared_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened names in the data that no declared column matches."""
    source, datasets = open_tables(spark, tables_dir)
    return audits.undeclared_keys(source, datasets)


def key_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and ``None`` texts per flattened name and dataset."""
    source, datasets = open_tables(spark, tables_dir)
    return audits.key_census(source, datasets)


def value_kind_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON kinds of every top-level value per dataset."""
    source, datasets = open_tables(spark, tables_dir)
    return audits.value_kind_profile(source, datasets)


def nesting_depth_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deeply lines nest, dict literals included."""
    source, datasets = open_tables(spark, tables_dir)
    return audits.nesting_depth_profile(source, datasets)


def embedded_dict_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each business attribute value is delivered."""
    source, datasets = open_tables(spark, tables_dir)
    return audits.embedded_dict_census(source, datasets[BUSINESS])


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines delivered more than once within the same file."""
    source, _ = open_tables(spark, tables_dir)
    return audits.duplicate_lines(source, [REVIEW, CHECKIN, BUSINESS])


def folder_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered file with arrival time, lines, bytes and blank lines."""
    source, _ = open_tables(spark, tables_dir)
    return audits.folder_inventory(source, LINE_TABLES)


def repeated_review_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review ids delivered on more than one good line."""
    source, datasets = open_tables(spark, tables_dir)
    return audits.repeated_review_ids(source, datasets[REVIEW])


def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business ids named by reviews but carried by no business line."""
    source, datasets = open_tables(spark, tables_dir)
    return audits.orphan_reviews(source, datasets[REVIEW], datasets[BUSINESS])


def orphan_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business ids with check-ins but no business line."""
    source, datasets = open_tables(spark, tables_dir)
    return audits.orphan_checkins(source, datasets[CHECKIN], datasets[BUSINESS])


def late_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder: good review lines, late ones and undated ones."""
    source, datasets = open_tables(spark, tables_dir)
    return audits.late_reviews(source, datasets[REVIEW])


def approx_value_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder: approximate quantiles and exact maximum of review text length."""
    source, datasets = open_tables(spark, tables_dir)
    return audits.value_length_quantiles(source, datasets[REVIEW])


# -- per-line transforms -----------------------------------------------------

def parse_json_records(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Top-level keys, kinds and texts of one folder's business lines."""
    source, datasets = open_tables(spark, tables_dir)
    business = datasets[BUSINESS]
    folder = folder or _earliest(source, business)
    return parse_records(source.lines(business, [folder]))


def stringify_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The string record of every loadable business line."""
    source, datasets = open_tables(spark, tables_dir)
    return flat.stringify_values(source.lines(datasets[BUSINESS]))


def flatten_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and values of business lines, flattening only real objects."""
    source, datasets = open_tables(spark, tables_dir)
    return flat.flatten_nested(source.lines(datasets[BUSINESS]))


def flatten_with_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each business's hours flattened into seven weekday columns."""
    source, datasets = open_tables(spark, tables_dir)
    return flat.flatten_with_prefix(source.lines(datasets[BUSINESS]), "hours", "hours",
                                    analytics.WEEKDAYS, "business_id")


def detect_embedded_dicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which business attribute strings hold a Python dict literal."""
    source, datasets = open_tables(spark, tables_dir)
    return flat.detect_embedded_dicts(source.lines(datasets[BUSINESS]), "attributes", "business_id")


def expand_embedded_dicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business attribute names after expanding objects and dict literals."""
    source, datasets = open_tables(spark, tables_dir)
    return flat.expand_embedded_dicts(source.lines(datasets[BUSINESS]), "attributes", "business_id")


def conform_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-in records laid onto the declared check-in columns."""
    source, datasets = open_tables(spark, tables_dir)
    checkin = datasets[CHECKIN]
    parsed = with_string_record(source.lines(checkin)).filter(F.col("status").isin(*LOADABLE))
    return conform_records(parsed, checkin, keep=["folder"])


# -- loads -------------------------------------------------------------------

def _load_one(spark: SparkSession, tables_dir: str, name: str, folder: str | None) -> DataFrame:
    source, datasets = open_tables(spark, tables_dir)
    dataset = datasets[name]
    folder = folder or _earliest(source, dataset)
    return loads.load_table(new_warehouse(spark), source, dataset, [folder])


def load_reviews(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Load one folder's review file into the review table; return its rows."""
    return _load_one(spark, tables_dir, REVIEW, folder)


# Check-in lines that can be loaded, as text columns, in SQL over the line
# tables: valid JSON that is null or an object naming only declared columns.
_GOOD_CHECKINS_SQL = """
SELECT folder, regexp_replace(line, '\r$', '') AS line_key,
       CASE json_type(line, '$.business_id') WHEN 'NULL' THEN 'None'
            ELSE json_extract_string(line, '$.business_id') END AS business_id,
       CASE json_type(line, '$.date') WHEN 'NULL' THEN 'None'
            ELSE json_extract_string(line, '$.date') END AS date
FROM checkin_lines
WHERE file_name = 'checkin.json' AND json_valid(line)
  AND (json_type(line) = 'NULL'
       OR (json_type(line) = 'OBJECT'
           AND list_has_all(['business_id', 'date'], json_keys(line))))
"""

LOAD_CHECKINS_SQL = f"""
SELECT business_id, date FROM ({_GOOD_CHECKINS_SQL}) AS good
WHERE folder = (SELECT min(folder) FROM checkin_lines WHERE file_name = 'checkin.json')
"""


def load_checkins(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Load one folder's check-in file into the check_in table; return its rows."""
    return _load_one(spark, tables_dir, CHECKIN, folder)


def load_businesses(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Load one folder's business file into the 109-column business table."""
    return _load_one(spark, tables_dir, BUSINESS, folder)


def load_folder(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Refresh the three tables from one folder; report their row counts."""
    source, datasets = open_tables(spark, tables_dir)
    folder = folder or _earliest(source, datasets[REVIEW])
    return loads.load_folder(new_warehouse(spark), source, datasets, folder)


def publish_folder(spark: SparkSession, tables_dir: str, folder: str | None = None,
                   database: str = "review_site") -> DataFrame:
    """Load one folder into tables that every session sharing the catalog can query by name.

    If the folder lacks a file, the run fails and no table changes. Returns
    each published column with the table's rows and how many fill it.
    """
    source, datasets = open_tables(spark, tables_dir)
    store = new_warehouse(spark, database)
    loads.load_folder(store, source, datasets, folder or _earliest(source, datasets[REVIEW]))
    profiles = []
    for d in datasets.values():
        published = store.read(d.table_name)
        profiles.append(audits.column_profile(published, d.columns).select(
            F.lit(d.table_name).alias("table_name"), "position", "column_name",
            F.expr("null_rows + none_rows + value_rows").alias("row_count"),
            F.expr("none_rows + value_rows").alias("filled_rows")))
    return reduce(DataFrame.unionByName, profiles)


def load_folders(spark: SparkSession, tables_dir: str, folders: Sequence[str] | None = None) -> DataFrame:
    """Rebuild the three tables from several folders; by default every clean one."""
    source, datasets = open_tables(spark, tables_dir)
    folders = folders or clean_folders(source, datasets, list(datasets))
    return loads.load_folders(new_warehouse(spark), source, datasets, folders)


def load_folder_with_quarantine(spark: SparkSession, tables_dir: str,
                                folder: str | None = None) -> DataFrame:
    """Load one folder's good lines and quarantine the bad ones with reasons.

    By default the folder is the one with the most bad lines, so the reject
    table has something to show.
    """
    source, datasets = open_tables(spark, tables_dir)
    if folder is None:
        worst = (audits.validate_folder(source, datasets).groupBy("folder").count()
                 .orderBy(F.col("count").desc(), "folder").limit(1).collect())
        folder = worst[0]["folder"] if worst else _earliest(source, datasets[REVIEW])
    return loads.load_folder_with_quarantine(new_warehouse(spark), source, datasets, folder)


def load_with_new_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every folder into tables that grow by undeclared names; report their columns."""
    source, datasets = open_tables(spark, tables_dir)
    return growth.load_with_new_columns(new_warehouse(spark), source, datasets)


def replace_table(spark: SparkSession, tables_dir: str, first: str | None = None,
                  second: str | None = None) -> DataFrame:
    """Replace check_in with one folder's rows, then another's, then no rows.

    Returns the rows the table held after the second replace (that version
    stays readable); after the third the table is empty but keeps its
    columns. By default the folders are the first two with a clean file.
    """
    source, datasets = open_tables(spark, tables_dir)
    checkin = datasets[CHECKIN]
    if first is None or second is None:
        clean = clean_folders(source, datasets, [CHECKIN])
        first, second = clean[0], clean[1] if len(clean) > 1 else clean[0]
    store = new_warehouse(spark)
    loads.load_table(store, source, checkin, [first])
    after_second = loads.load_table(store, source, checkin, [second])
    loads.load_table(store, source, checkin, [])
    return after_second


def replace_folder_partition(spark: SparkSession, tables_dir: str,
                             folders: Sequence[str] | None = None) -> DataFrame:
    """Load folders one by one into a review table partitioned by folder.

    By default every folder in name order and then the first one again. A
    step whose file has a bad line fails alone and changes no partition.
    """
    source, datasets = open_tables(spark, tables_dir)
    review = datasets[REVIEW]
    if folders is None:
        folders = delivered_folders(source, review)
        folders = folders + folders[:1]
    store = new_warehouse(spark)
    loads.load_partitions(store, source, review, folders, "review_by_folder")
    return store.read("review_by_folder").select("folder", *review.columns)


# -- merges and analysis ------------------------------------------------------

def _merged(spark: SparkSession, tables_dir: str, name: str, database: str | None = None) -> DataFrame:
    store = new_warehouse(spark, database)
    source, datasets = open_tables(spark, tables_dir, store)
    dataset = datasets[name]
    table = f"{dataset.table_name}_latest"
    for folder in delivered_folders(source, dataset):
        loads.merge_folder(store, source, dataset, folder, KEYS[name], table)
    return store.read(table)


def merge_reviews_latest(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Upsert every folder's reviews, in name order, into one table by review_id.

    Given a ``database`` in which users were erased, their reviews stay away.
    """
    return _merged(spark, tables_dir, REVIEW, database)


def erase_users(spark: SparkSession, tables_dir: str, users: Collection[str] | None = None, database: str | None = None) -> DataFrame:
    """Erase users' reviews from all delivered review files and from the merged table.

    Returns kept and erased lines per file. By default the user with most lines goes. Later jobs
    that name the same ``database`` read the files without those lines, in any session.
    """
    source, datasets = open_tables(spark, tables_dir)
    review, store = datasets[REVIEW], new_warehouse(spark, database)
    users = [erasure.busiest(source, review)] if users is None else users
    erasure.erase_lines(store, source, review, users, KEYS[REVIEW], f"{review.table_name}_latest")
    return store.read(erasure.ERASURES)


MERGE_CHECKINS_LATEST_SQL = f"""
SELECT business_id, date FROM ({_GOOD_CHECKINS_SQL}) AS good
WHERE business_id IS NOT NULL AND business_id <> 'None'
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY folder DESC, line_key DESC) = 1
"""


def merge_checkins_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every folder's check-ins, in name order, into one table by business_id."""
    return _merged(spark, tables_dir, CHECKIN)


def merge_businesses_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every folder's businesses, in name order, into one table by business_id."""
    return _merged(spark, tables_dir, BUSINESS)


def withdraw_folder(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Merge every folder into the three tables, then take one back out; the rows that this changes.

    By default the latest folder with reviews goes.
    """
    source, datasets = open_tables(spark, tables_dir)
    folder, store = folder or delivered_folders(source, datasets[REVIEW])[-1], new_warehouse(spark)

    def merged_without(dataset: Dataset) -> DataFrame:
        for name in delivered_folders(source, dataset):
            loads.merge_folder(store, source, dataset, name, KEYS[dataset.name], dataset.table_name)
        return loads.withdraw_folder(store, dataset, KEYS[dataset.name], folder, dataset.table_name)

    return reduce(DataFrame.unionByName, loads.run_together([lambda d=d: merged_without(d) for d in datasets.values()]))


def snapshot_folder(spark: SparkSession, tables_dir: str, folder: str = "snapshot") -> DataFrame:
    """Write the merged rows of all three datasets as one new delivery folder; return its records."""
    source, datasets = open_tables(spark, tables_dir)
    return snapshots.snapshot_folder(spark, source, datasets, KEYS, scratch_path(spark, "deliveries"), folder)


def _latest(spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The merged rows of a dataset: its key and the given columns, or all of them."""
    source, datasets = open_tables(spark, tables_dir)
    return loads.merge_all(source, datasets[name], KEYS[name], columns=columns)


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.typed_reviews(_latest(spark, tables_dir, REVIEW, analytics.TYPED_REVIEW_COLUMNS))


def typed_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged reviews with typed numbers, stars and review time."""
    return _typed(spark, tables_dir)


def typed_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged businesses with typed columns and a map of clean attribute values."""
    source, datasets = open_tables(spark, tables_dir)
    business = datasets[BUSINESS]
    columns = [c for c in business.columns if c in analytics.TYPED_BUSINESS_COLUMNS or c.startswith(analytics.ATTRIBUTE)]
    return analytics.typed_businesses(loads.merge_all(source, business, KEYS[BUSINESS], columns=columns))


CHECKIN_VISITS_SQL = f"""
SELECT business_id, CAST(strptime(item, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS visit
FROM (
    SELECT business_id, trim(unnest(string_split(date, ','))) AS item
    FROM ({MERGE_CHECKINS_LATEST_SQL}) AS merged
    WHERE date IS NOT NULL AND date <> 'None'
) AS items
WHERE regexp_full_match(item, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
"""


def checkin_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per visit time of each business's latest check-in list."""
    return analytics.checkin_visits(_latest(spark, tables_dir, CHECKIN))


def checkin_list_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order, repeats and span of each business's latest check-in list."""
    return analytics.checkin_list_quality(_latest(spark, tables_dir, CHECKIN))


def lost_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-in lists that no longer name visits of the business's list before."""
    source, datasets = open_tables(spark, tables_dir)
    checkin = datasets[CHECKIN]
    return analytics.lost_visits(loads.delivered_versions(source.lines(checkin), checkin, KEYS[CHECKIN]))


def business_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening and closing minutes per weekday of each business."""
    return analytics.business_hours(_latest(spark, tables_dir, BUSINESS, [f"hours_{d}" for d in analytics.WEEKDAYS]))


def business_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per business and distinct category."""
    return analytics.business_categories(_latest(spark, tables_dir, BUSINESS, ["categories"]))


def review_count_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered review_count against the merged reviews per business."""
    return analytics.review_count_drift(_latest(spark, tables_dir, BUSINESS, ["review_count"]),
                                        _latest(spark, tables_dir, REVIEW, ["business_id"]))


def business_rating_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed stars against the mean stars of merged reviews per business."""
    return analytics.business_rating_check(_latest(spark, tables_dir, BUSINESS, ["stars"]),
                                           _typed(spark, tables_dir))


def best_in_city(spark: SparkSession, tables_dir: str, k: int = 10, m: int = 5) -> DataFrame:
    """The k best-rated businesses of every city and category, of those with m rated reviews."""
    businesses = _latest(spark, tables_dir, BUSINESS, ["name", "state", "city", "categories"])
    return analytics.best_in_city(businesses, _typed(spark, tables_dir), k, m)


def business_month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each business's reviews, stars and visits month by month."""
    visits = analytics.checkin_visits(_latest(spark, tables_dir, CHECKIN))
    return analytics.business_month_report(_latest(spark, tables_dir, BUSINESS, ["name"]),
                                           _typed(spark, tables_dir), visits)


def top_reviewed_businesses(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k businesses with the most merged reviews, ranked."""
    return analytics.top_reviewed(_latest(spark, tables_dir, REVIEW, ["business_id"]), k)


def approx_distinct_per_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct texts per declared column of the merged businesses."""
    source, datasets = open_tables(spark, tables_dir)
    business = datasets[BUSINESS]
    merged = loads.merge_all(source, business, KEYS[BUSINESS])
    return audits.approx_distinct_per_column(merged, business.columns)


def column_fill_profile(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """NULL, ``None`` and other counts per column of one loaded business table."""
    source, datasets = open_tables(spark, tables_dir)
    business = datasets[BUSINESS]
    folder = folder or clean_folders(source, datasets, [BUSINESS])[0]
    store = new_warehouse(spark)
    loads.load_table(store, source, business, [folder])
    return audits.column_profile(store.read(business.table_name), business.columns)


def business_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared business columns that changed between consecutive deliveries."""
    source, datasets = open_tables(spark, tables_dir)
    business = datasets[BUSINESS]
    versions = loads.delivered_versions(source.lines(business), business, "business_id")
    return analytics.business_changes(versions, "business_id", business.columns)


def business_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each business record with the folders between which it held."""
    source, datasets = open_tables(spark, tables_dir)
    business = datasets[BUSINESS]
    versions = loads.delivered_versions(source.lines(business), business, "business_id")
    return analytics.history(versions, "business_id", business.columns)


def reviews_with_record_then(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review with the business record that held in the month it was written."""
    return timeline.reviews_with_record_then(_typed(spark, tables_dir), business_history(spark, tables_dir))


def rating_totals_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review counts and star totals per business, kept folder by folder; the totals that each folder changed."""
    source, datasets = open_tables(spark, tables_dir)
    store = new_warehouse(spark)
    for folder in delivered_folders(source, datasets[REVIEW]):
        totals.apply_folder(store, source, datasets[REVIEW], folder)
    return totals.changes_by_folder(store)


def same_business_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of businesses with nearly the same name and address in one city."""
    businesses = _latest(spark, tables_dir, BUSINESS, ["name", "address", "city", "state"])
    return duplicates.same_business_candidates(duplicates.listings(businesses))


def nearby_businesses(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k nearest other businesses of every business that has a position."""
    return nearby.nearby_businesses(nearby.positions(_latest(spark, tables_dir, BUSINESS, ["latitude", "longitude"])), k)


PERIODS = (("2026-01", "2026-06"), ("2026-07", "2026-12"), ("2026-01", "2026-12"))


def audience_by_period(spark: SparkSession, tables_dir: str, periods: Sequence[tuple[str, str]] = PERIODS) -> DataFrame:
    """Reviews and estimated reviewers per business and period, from stored monthly summaries."""
    monthly = new_warehouse(spark).replace("monthly_audience", audience.monthly_audience(_typed(spark, tables_dir)))
    return audience.audience_by_period(monthly, periods)


def reviewer_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and businesses by their standing in the network of reviews."""
    return influence.reviewer_ranking(_typed(spark, tables_dir))


def also_reviewed(spark: SparkSession, tables_dir: str, k: int = 10, m: int = 2) -> DataFrame:
    """For every business the k others that share most of its reviewers, of those sharing at least m."""
    return affinity.also_reviewed(_typed(spark, tables_dir), k, m)
