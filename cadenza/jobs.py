"""Named queries.  Each takes ``(spark, tables_dir)``, where ``tables_dir`` holds
the landed tables as ``<name>.parquet``, and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.genres import FALLBACK_SEED_GENRES
from cadenza.operators import cleaning, collab, features, gold, ingest, lineage, reports, similarity, taste
from cadenza.operators import recommend as rec
from cadenza.operators.explain import explain
from cadenza.plans import checks, data_tests, history, serving
from cadenza.plans import model as model_plan
from cadenza.plans.catalog import Catalog
from cadenza.plans.ingest import grow_manifest, run_backfill, run_ingest
from cadenza.plans.layers import run_gold, run_silver
from cadenza.plans.listening import recommend_cold, recommend_unheard, train_on_listening
from cadenza.plans.refresh import refresh_catalog
from cadenza.session import ensure_checkpoint_dir, join_path, scratch_dir, warehouse_dir
from cadenza.sources import bronze
from cadenza.sources.landed import Landed, TRACK_PAYLOAD, table_path
from cadenza.sources.passes import PassStore
from cadenza.streaming import jobs as streaming


# --- bronze and silver -------------------------------------------------------

def read_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed track records in arrival order with 1-based arrival numbers."""
    return cleaning.read_bronze(Landed(spark, tables_dir).track_records)


def parse_release_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw release-date string and its lenient parse."""
    return cleaning.parse_release_dates(Landed(spark, tables_dir).track_records)


def clean_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver tracks."""
    return Catalog(spark, tables_dir).silver_tracks


def clean_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver artists."""
    return Catalog(spark, tables_dir).silver_artists


def clean_audio_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver audio features."""
    return Catalog(spark, tables_dir).silver_audio_features


def cleaning_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped and out-of-range counts of the audio-feature cleaning."""
    return cleaning.cleaning_stats(Landed(spark, tables_dir).feature_records)


def tag_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw artist tag with its genre category."""
    return cleaning.tag_categories(Landed(spark, tables_dir).artist_records)


# --- gold ----------------------------------------------------------------------

def dim_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold track dimension."""
    return Catalog(spark, tables_dir).dim_tracks


def dim_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold artist dimension."""
    return Catalog(spark, tables_dir).dim_artists


def fact_audio_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold audio-feature fact table (inner join to track keys)."""
    return Catalog(spark, tables_dir).fact_audio_features


def fact_audio_features_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy fact form keeping feature rows without a silver track."""
    cat = Catalog(spark, tables_dir)
    return gold.fact_audio_features(cat.silver_audio_features, cat.silver_tracks, how="left")


def fact_user_top_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold fact table of listeners' top tracks, written and read back."""
    cat = Catalog(spark, tables_dir)
    out = join_path(warehouse_dir(spark), "gold", "fact_user_top_tracks")
    gold.fact_user_top_tracks(cat.landed.track_records, cat.silver_tracks).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def genre_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks and mean composite popularity per genre."""
    return gold.genre_popularity(Catalog(spark, tables_dir).dim_tracks)


def genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks per genre, most first."""
    return gold.genre_counts(Catalog(spark, tables_dir).dim_tracks)


def genre_counts_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five genres with the most tracks."""
    return gold.genre_counts(Catalog(spark, tables_dir).dim_tracks, top=5)


def catalog_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of gold tracks and artists."""
    cat = Catalog(spark, tables_dir)
    return gold.catalog_totals(cat.dim_tracks, cat.dim_artists)


# --- quality and contracts ---------------------------------------------------------

def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per required column of silver tracks."""
    return checks.null_counts(Catalog(spark, tables_dir))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed track rows beyond the first per id."""
    return checks.duplicate_count(Catalog(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quality record per silver table."""
    return checks.quality_reports(Catalog(spark, tables_dir))


def validate_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact contract validation of each silver table."""
    return checks.validate_contracts(Catalog(spark, tables_dir))


def contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contract violation of the silver tables, one row per broken check,
    written to the quarantine table and read back."""
    out = join_path(warehouse_dir(spark), "quarantine")
    checks.contract_violations(Catalog(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def test_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated non-null ids in silver and gold tables."""
    return data_tests.test_unique(Catalog(spark, tables_dir))


def test_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of required gold columns."""
    return data_tests.test_not_null(Catalog(spark, tables_dir))


def test_accepted_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-range counts of bounded gold columns."""
    return data_tests.test_accepted_range(Catalog(spark, tables_dir))


def test_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All declared staging and gold data tests."""
    return data_tests.test_suite(Catalog(spark, tables_dir))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the silver and gold tables, as stored, and their contracts."""
    folder = join_path(warehouse_dir(spark), "tables")
    checks.store_tables(Catalog(spark, tables_dir), folder)
    return checks.schema_drift(spark, folder)


# --- features, model and recommendations ------------------------------------------------

def _feature_matrix(cat: Catalog) -> DataFrame:
    return features.feature_matrix(cat.fact_audio_features, cat.dim_tracks)


def _content_vectors(cat: Catalog) -> DataFrame:
    """Content vectors over a stored feature matrix: their statistics and every search read it again."""
    ensure_checkpoint_dir(cat.spark)
    return features.content_vectors(_feature_matrix(cat).checkpoint())


def _fit(cat: Catalog, content_only: bool = True):
    """The model to serve from; serving makes do with the content signal if no listener model can be had."""
    return model_plan.fit(cat.spark, cat.fact_audio_features, cat.dim_tracks, cat.landed.taste_weights,
                          content_only=content_only)


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 22-value feature vector per track."""
    return _feature_matrix(Catalog(spark, tables_dir))


def content_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scored content vectors."""
    return _content_vectors(Catalog(spark, tables_dir))


def user_item_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min-max scaled affinity of every listener to every track."""
    cat = Catalog(spark, tables_dir)
    return collab.user_item_scores(collab.taste_vectors(cat.landed.taste_weights), _feature_matrix(cat))


def collab_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank-k reconstruction of the listener-by-track matrix."""
    cat = Catalog(spark, tables_dir)
    fm = _feature_matrix(cat)
    users, items, info = collab.collab_model(collab.taste_vectors(cat.landed.taste_weights), fm)
    return collab.reconstruction(users, items, info["listeners"], info["tracks"])


def prepare_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated and normalized recommendation requests."""
    return rec.prepare_requests(Landed(spark, tables_dir).rec_requests)


def seed_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean content vector of each request's known liked tracks."""
    cat = Catalog(spark, tables_dir)
    prepared = rec.prepare_requests(cat.landed.rec_requests)
    return rec.seed_centroids(prepared.where("accepted"), _content_vectors(cat), features.N_FEATURES)


def content_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content-similarity pool per request."""
    cat = Catalog(spark, tables_dir)
    vectors = _content_vectors(cat)
    prepared = rec.prepare_requests(cat.landed.rec_requests)
    centroids = rec.seed_centroids(prepared.where("accepted"), vectors, features.N_FEATURES)
    return rec.content_scores(prepared, centroids, vectors)


def collab_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collaborative pool per request of a known listener."""
    cat = Catalog(spark, tables_dir)
    m = _fit(cat)
    prepared = rec.prepare_requests(cat.landed.rec_requests)
    return rec.collab_scores(prepared, m.user_factors, m.item_factors)


def recommend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hybrid recommendations for every accepted request."""
    cat = Catalog(spark, tables_dir)
    return serving.score_requests(_fit(cat), cat.landed.rec_requests).recommendations


def all_user_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collaborative top ten for every model listener."""
    return serving.all_listener_recommendations(_fit(Catalog(spark, tables_dir)))


def similar_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ten nearest tracks per track by content cosine."""
    return rec.similar_tracks(_content_vectors(Catalog(spark, tables_dir)))


def _enriched(cat: Catalog, model=None):
    model = model or _fit(cat)
    scored = serving.score_requests(model, cat.landed.rec_requests)
    return rec.enrich(scored.recommendations, scored.prepared, cat.dim_tracks), scored, model


def train_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the gold tables, store the model, and describe the stored model."""
    cat = Catalog(spark, tables_dir)
    path = join_path(warehouse_dir(spark), "model")
    model_plan.save(_fit(cat, content_only=False), path)
    return model_plan.model_summary(model_plan.load(spark, path))


def batch_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve all requests from a stored model; write results and rejected requests."""
    cat = Catalog(spark, tables_dir)
    base = warehouse_dir(spark)
    model_path = join_path(base, "model")
    model_plan.save(_fit(cat), model_path)
    enriched, scored, _ = _enriched(cat, model_plan.load(spark, model_path))
    out = join_path(base, "recommendations")
    enriched.write.mode("overwrite").parquet(out)
    serving.rejected(scored.prepared).write.mode("overwrite").parquet(join_path(base, "rejected_requests"))
    return spark.read.parquet(out)


def diverse_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hybrid recommendations whose lists span at least four genres where they can."""
    cat = Catalog(spark, tables_dir)
    scored = serving.score_requests(_fit(cat), cat.landed.rec_requests)
    return rec.diversify(rec.candidates(scored.prepared, scored.content, scored.collab), cat.dim_tracks)


def _heard(cat: Catalog) -> DataFrame:
    return gold.fact_user_top_tracks(cat.landed.track_records, cat.silver_tracks).select("user_id", "track_id")


def listening_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten new tracks per listener, from a stored model of listeners' top tracks."""
    ensure_checkpoint_dir(spark)
    heard = _heard(Catalog(spark, tables_dir)).distinct().checkpoint()
    store = PassStore(spark, join_path(warehouse_dir(spark), "listening_model"))
    return recommend_unheard(heard, store, train_on_listening(heard, store))


def cold_start_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten tracks for each listener that are in nobody's top list yet."""
    cat = Catalog(spark, tables_dir)
    return recommend_cold(_heard(cat), _content_vectors(cat))


def explain_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reasons for every hybrid recommendation: a similar liked track, a liked artist, a taste."""
    cat = Catalog(spark, tables_dir)
    scored = serving.score_requests(_fit(cat), cat.landed.rec_requests)
    matrix = _feature_matrix(cat).checkpoint()
    return explain(scored.recommendations.checkpoint(), scored.prepared, cat.dim_tracks, features.content_vectors(matrix),
                   collab.taste_vectors(cat.landed.taste_weights), matrix)


RECOMMENDERS = ["popularity", "taste", "listening"]


def compare_recommenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity, taste profiles and real listening, judged by what the same listeners later liked."""
    cat = Catalog(spark, tables_dir)
    lists = {"taste": serving.all_listener_recommendations(_fit(cat, content_only=False)), "listening": listening_model(spark, tables_dir)}
    lists = {name: rows.select("user_id", "track_id").checkpoint() for name, rows in lists.items()}
    likes, dim = cat.landed.held_out_likes, cat.dim_tracks.checkpoint()
    judged = likes.select("user_id").distinct()
    for rows in lists.values():
        judged = judged.join(rows, "user_id", "left_semi")
    popular = dim.orderBy(F.round("composite_popularity", 9).desc(), "track_id").limit(rec.DEFAULT_N).select("track_id").collect()
    top = F.array(*[F.lit(row["track_id"]) for row in popular]).cast("array<string>")
    every = judged.select(F.lit("popularity").alias("recommender"), "user_id", F.explode(top).alias("track_id"))
    for name, rows in lists.items():
        every = every.union(rows.join(judged, "user_id", "left_semi").select(F.lit(name), "user_id", "track_id"))
    return rec.compare_lists(every.checkpoint(), likes, dim, RECOMMENDERS)


def export_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON document of enriched recommendations per request."""
    enriched, _, _ = _enriched(Catalog(spark, tables_dir))
    return rec.export_json(enriched)


def recommendation_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision at k, genre variety and vector coverage of a batch of recommendations."""
    cat = Catalog(spark, tables_dir)
    enriched, scored, model = _enriched(cat)
    return rec.recommendation_metrics(enriched, scored.prepared, cat.landed.held_out_likes,
                                            cat.dim_tracks, model.content_vectors)



def rec_coverage_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each genre among a batch of recommendations versus its share of the catalog."""
    cat = Catalog(spark, tables_dir)
    enriched, _, _ = _enriched(cat)
    return rec.genre_coverage(enriched, cat.dim_tracks)


# --- reports and lookups ------------------------------------------------------------------

DEFAULT_FRESHNESS_AT = "2026-09-01T00:00:00+00:00"


def feature_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin histogram of each scaled audio feature over the fact table."""
    return reports.feature_histogram(Catalog(spark, tables_dir).fact_audio_features)


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each scaled audio feature."""
    return reports.approx_feature_quantiles(Catalog(spark, tables_dir).fact_audio_features)


def approx_distinct_tracks_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct searched tracks per seed genre."""
    return reports.approx_distinct_tracks_per_genre(Landed(spark, tables_dir).track_records)


def data_freshness(spark: SparkSession, tables_dir: str, at: str = DEFAULT_FRESHNESS_AT) -> DataFrame:
    """Latest landing time and age per data type."""

    return reports.data_freshness(_landed_types(Landed(spark, tables_dir)), dt.datetime.fromisoformat(at))


def _landed_types(landed: Landed) -> list[tuple[DataFrame, str]]:
    """All landed tables with the column or name that tells their data types."""
    return [(landed.track_records, "data_type"), (landed.artist_records, "data_type"),
            (landed.feature_records, "audio_features"), (landed.provider_matches, "provider_lookup"),
            (landed.provider_features, "provider_features"), (landed.listener_profiles, "user_profile")]


def landing_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a data type landed far fewer records than before, or too late."""
    return lineage.landing_alerts(_landed_types(Landed(spark, tables_dir)))


def file_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fate of every landed record, counted per raw file."""
    return lineage.file_lineage(Landed(spark, tables_dir))


def listening_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genre's monthly share of listeners' current favourites, and its change."""
    cat = Catalog(spark, tables_dir)
    return taste.listening_trends(cat.landed.track_records, cat.dim_tracks)


def related_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten artists that share each artist's listeners most."""
    cat = Catalog(spark, tables_dir)
    return taste.related_artists(cat.landed.artist_records, cat.dim_artists)


def artist_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows of the followed artists."""
    cat = Catalog(spark, tables_dir)
    return reports.artist_detail(reports.followed_artist_ids(cat.landed.artist_records), cat.dim_artists)


def artists_not_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Followed artist ids that the gold artist table lacks."""
    cat = Catalog(spark, tables_dir)
    return reports.artists_not_found(reports.followed_artist_ids(cat.landed.artist_records), cat.dim_artists)


def model_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners known to the collaborative model, sorted."""
    return reports.model_users(Landed(spark, tables_dir).taste_weights)


# --- ingest --------------------------------------------------------------------------------

DEFAULT_RUN_TIME = "2026-09-01T00:00:00+00:00"


def _lake(spark: SparkSession) -> PassStore:
    """Where ingest passes land their records; calls share it if ``cadenza.warehouse.dir`` is set."""
    return PassStore(spark, join_path(warehouse_dir(spark), "lake"))


def merge_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One artist row per ingest run from its listener lists."""
    return ingest.merge_artists(Landed(spark, tables_dir).artist_records)


def seed_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search seed genres per ingest run."""
    return ingest.seed_genres(Landed(spark, tables_dir).artist_records)


def expand_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tracks found by genre search per ingest run."""
    return ingest.expand_catalog(Landed(spark, tables_dir).track_records).select(*ingest.EXPAND_CATALOG_COLUMNS)


def merge_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search hits and top tracks merged per ingest run."""
    return ingest.merge_tracks(Landed(spark, tables_dir).track_records).select(*ingest.MERGE_TRACKS_COLUMNS)


def new_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed track and artist ids missing from the manifest."""
    landed = Landed(spark, tables_dir)
    return ingest.new_ids(landed.track_records, landed.artist_records, landed.catalog_manifest)


def update_manifest(spark: SparkSession, tables_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """The manifest grown by the new ids, whose records are landed first."""
    return grow_manifest(spark, Landed(spark, tables_dir), _lake(spark), dt.datetime.fromisoformat(run_time))


def artist_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New artists per ingest run, payload held or to look up."""
    landed = Landed(spark, tables_dir)
    return ingest.artist_worklist(landed.track_records, landed.artist_records, landed.catalog_manifest)


def resolve_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-provider features for every landed track id."""
    landed = Landed(spark, tables_dir)
    requested = landed.track_records.where(ingest.non_empty_id()).select(F.col("id").alias("track_id"))
    return ingest.resolve_features(requested, landed.provider_matches, landed.provider_features)


def backfill_features(spark: SparkSession, tables_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Resolve and land features for manifest tracks that have none."""
    return run_backfill(spark, Landed(spark, tables_dir), _lake(spark), dt.datetime.fromisoformat(run_time))


def ingest_run(spark: SparkSession, tables_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Whole incremental ingest: land new records per run and grow the manifest."""
    landed = Landed(spark, tables_dir)
    return run_ingest(spark, landed, _lake(spark), dt.datetime.fromisoformat(run_time), landed.catalog_manifest)


def ingest_chosen_genres(spark: SparkSession, tables_dir: str, genres: list[str] | None = FALLBACK_SEED_GENRES,
                         tracks_per_genre: int = ingest.TRACKS_PER_GENRE, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """The incremental ingest with the caller's own search genres in place of the derived ones."""
    landed = Landed(spark, tables_dir)
    return run_ingest(spark, landed, _lake(spark), dt.datetime.fromisoformat(run_time), landed.catalog_manifest,
                      genres, tracks_per_genre)


def catalog_refresh(spark: SparkSession, tables_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """The gold track dimension after ingest, cleaning and modelling, each over what the one before it stored."""
    return refresh_catalog(spark, Landed(spark, tables_dir), _lake(spark), dt.datetime.fromisoformat(run_time))


def _ingest_plan(landed: Landed) -> dict[str, DataFrame]:
    return ingest.ingest_plan(landed.track_records, landed.artist_records, landed.catalog_manifest,
                              landed.provider_matches, landed.provider_features)


def land_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every new artist with its payload under its ingest run."""
    ensure_checkpoint_dir(spark)
    landed = Landed(spark, tables_dir)
    plan = _ingest_plan(landed)
    artists = ingest.land_artists(plan["artists"], plan["listener"], landed.artist_records).checkpoint()
    records = artists.drop("source").withColumnRenamed("artist_id", "id").withColumns({
        "followers": F.struct(F.col("followers").alias("total")),
        "fetched_at": F.lit(dt.datetime.fromisoformat(DEFAULT_RUN_TIME)).cast("timestamp")})
    bronze.write_bronze(records, join_path(warehouse_dir(spark), "bronze"), "artists")
    return artists


def ingest_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many new tracks, audio features and artists each ingest run lands."""
    landed = Landed(spark, tables_dir)
    plan = _ingest_plan(landed)
    artists = ingest.land_artists(plan["artists"], plan["listener"], landed.artist_records)
    rows = plan["landed"].where("data_type <> 'artists'").select("data_type", "batch_id").unionByName(
        artists.select(F.lit("artists").alias("data_type"), "batch_id"))
    return ingest.batch_counts(rows, ingest.run_order(landed.track_records, landed.artist_records))


def write_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the personal top-track lists as bronze files and summarize what a reader finds."""

    ensure_checkpoint_dir(spark)
    root = join_path(scratch_dir(spark, "bronze"), "user_top_tracks")
    tops = Landed(spark, tables_dir).track_records.where(F.col("data_type") == "user_top_tracks")
    bronze.write_bronze(tops.select("data_type", "time_range", "batch_id", "fetched_at", *TRACK_PAYLOAD.fieldNames()),
                        root, "data_type", "time_range")
    back = bronze.read_bronze_files(spark, root, TRACK_PAYLOAD)
    return bronze.landed_summary(back)


# --- layer jobs ----------------------------------------------------------------------------

def silver_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze-to-silver job with quality and contract gates."""
    status, _ = run_silver(Catalog(spark, tables_dir), join_path(warehouse_dir(spark), "silver"))
    return status


def gold_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver-to-gold job with quality gates, named tables and the declared tests."""
    cat = Catalog(spark, tables_dir)
    status, _ = run_gold(spark, cat.silver_tracks, cat.silver_artists, cat.silver_audio_features,
                         join_path(warehouse_dir(spark), "gold"))
    return status


def track_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each track's name and popularity, with newly landed files added to the stored history."""
    store = PassStore(spark, join_path(warehouse_dir(spark), "track_history"))
    history.add_to_history(Landed(spark, tables_dir).track_records, store)
    return history.read_history(store)


def date_backfill(spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Silver tracks by day after cleaning a range of days again.

    Without a range, every day is cleaned once, and then the last seven days that have tracks again.
    """
    landed = Landed(spark, tables_dir)
    store = PassStore(spark, join_path(warehouse_dir(spark), "silver_by_day"))
    if first and last:
        ranges = [(first, last)]
    else:
        days, track_days = history.days_with_records(landed), history.days_with_records(landed, ["tracks"])
        ranges = [(days[0], days[-1]), (track_days[-7:][0], track_days[-1])]
    for start, end in ranges:
        history.rebuild_days(landed, store, start, end)
    return history.read_days(store, "tracks")


def approx_similar_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ten nearest tracks per track (hashing), with exact cosines."""
    return similarity.approx_similar_tracks(_content_vectors(Catalog(spark, tables_dir)))


def _liked_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Landed(spark, tables_dir).held_out_likes.select("track_id").where(F.col("track_id").isNotNull()).distinct()


def track_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Details with nested audio features for every track listeners later liked."""
    cat = Catalog(spark, tables_dir)
    return reports.track_detail(_liked_ids(spark, tables_dir), cat.dim_tracks, cat.fact_audio_features)


def tracks_not_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Liked track ids that the gold track table lacks."""
    return reports.tracks_not_found(_liked_ids(spark, tables_dir), Catalog(spark, tables_dir).dim_tracks)


def track_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every track id of the gold track dimension."""
    return Catalog(spark, tables_dir).dim_tracks.select("track_id")


def listener_profile_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest landed profile of every listener."""
    return reports.latest_profiles(Landed(spark, tables_dir).listener_profiles)


def request_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused recommendation requests per reason and day."""
    requests = Landed(spark, tables_dir).rec_requests
    return reports.request_rejections(rec.prepare_requests(requests), requests)


def catalog_growth_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New tracks, artists and features an ingest pass lands, per landing day."""
    landed = Landed(spark, tables_dir)
    plan = ingest.ingest_plan(landed.track_records, landed.artist_records, landed.catalog_manifest,
                              landed.provider_matches, landed.provider_features)
    return ingest.growth_by_day(plan["landed"], ingest.run_order(landed.track_records, landed.artist_records))


# --- streaming ----------------------------------------------------------------------------

def _landing(tables_dir: str, *names: str) -> dict[str, str]:
    """Where to stream landed tables from: patterns, since a stream takes a single file only by pattern."""
    return {name: table_path(tables_dir, name) + "*" for name in names}


def landing_lag_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed track records per day, with how many came late and the longest lag."""
    landing = _landing(tables_dir, "track_records")
    return streaming.landing_lag_daily(spark, landing["track_records"], scratch_dir(spark, "landing-lag"))


def silver_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver tracks, kept current together with silver audio features and artists as files land."""
    landing = _landing(tables_dir, "track_records", "feature_records", "artist_records")
    return streaming.silver_incremental(spark, landing, scratch_dir(spark, "silver-incremental"))["tracks"]


def ingest_stream(spark: SparkSession, tables_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """The incremental ingest, with all landed records read as streams."""
    return streaming.ingest_stream(spark, _landing(tables_dir, *streaming.INGEST_SOURCES), Landed(spark, tables_dir).catalog_manifest,
                                   scratch_dir(spark, "ingest-stream"), dt.datetime.fromisoformat(run_time))
