"""Incremental provider and site entity resolution with learned match models and stable ids.

Each load merges its distinct records into the stored ones and re-resolves only those affected:

1. Sites. Addresses with equal parsed components are one place. Places in the same address block
   (postal area or city, house number, unit) with similar street names are scored by the site model,
   and each connected component of matches forms a site entity.
2. Providers. Each valid NPI is an entity. NPIs are never merged, since different providers can
   share a name and address. A name without an NPI is matched to the highest-scoring NPI among those
   with a similar name at the same site or the same name in the same city. An unmatched name becomes
   its own entity.
3. Each entity inherits the id that most of its records had before.

The result equals a full recompute, which large loads run directly, and only changed members are
written. To keep rows narrow, record keys are derived on read, and rows of the same site are
co-located so that repeated values compress well. The entities are published as one denormalized
provider-site view.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    sha1,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from medroster.functions.address import ADDRESS_FIELDS, EMPTY_SITE_ID
from medroster.functions.aggregates import first_by, most_frequent
from medroster.functions.dates import utc_midnight
from medroster.functions.names import name_key_of
from medroster.functions.npi import has_valid_check_digit
from medroster.functions.text import empty_to_null
from medroster.learning.comparisons import (
    PROVIDER_LEVELS,
    SITE_COMPARISONS,
    compare_providers,
    compare_sites,
    specialty_profile,
    with_person_profile,
    with_site_profile,
)
from medroster.learning.pair_models import (
    MATCH_THRESHOLD,
    provider_patterns,
    site_patterns,
)
from medroster.learning.weights import MatchWeights, fit_supervised
from medroster.mastering.keys import NPI, STD_SITE, standardize
from medroster.operators.components import with_component
from medroster.operators.edit_join import select_unique_best_match, edit_distance_join
from medroster.operators.hot_keys import repartition_unless_skewed
from medroster.operators.joins import null_safe_join, skew_join
from medroster.operators.stable_ids import carry_over_ids
from medroster.plans.canonical import DEFAULT_CUTOFF
from medroster.session import run_concurrently
from medroster.sources.commits import BatchId
from medroster.sources.inputs import Inputs
from medroster.sources.loads import LoadLog
from medroster.sources.storage import (
    estimated_bytes,
    fits_broadcast,
    job_folder,
    materialize,
    write_table,
)
from medroster.sources.tables import UpsertTable

# Site matches are transitive, so one false positive can merge two entities. Require more than 0.5.
SITE_THRESHOLD = 0.7

# Once a load reaches this fraction of the stored addresses, a full recompute is cheaper.
LARGE_LOAD = 0.25

PLACE_PARTS = ("house", "street", "unit", "area", "city")
MENTION_KEY = (NPI, "name_key", STD_SITE)
ADDRESS_BLOCK_KEY = ("town", "house", "unit")

# Mention columns required for matching.
PROFILE_COLUMNS = ("name", "specialty", "site", "place")

_SITE_TRACKED_COLUMNS = ("record_count", "place")
_MENTION_TRACKED_COLUMNS = ("record_count", "specialty", "site", "place")
_PREVIOUS_COLUMNS = ("previous_cluster", "previous_entity_id")


class EntityResolver:
    """Stores distinct addresses and provider mentions, and resolves them to entities per load."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        provider_model: MatchWeights,
        site_model: MatchWeights,
        abbreviations: Mapping[str, str],
    ):
        self.spark = spark
        self.provider_model = provider_model
        self.site_model = site_model
        self.abbreviations = abbreviations
        self.addresses = UpsertTable(
            spark, f"{folder}/addresses", [STD_SITE, *ADDRESS_FIELDS, "site_name"]
        )
        self.mentions = UpsertTable(spark, f"{folder}/mentions", MENTION_KEY)
        self.sites = UpsertTable(spark, f"{folder}/site_members", [STD_SITE])
        self.providers = UpsertTable(spark, f"{folder}/provider_members", MENTION_KEY)

    def load(
        self, load_id: BatchId, records: DataFrame, is_recount: bool = False
    ) -> None:
        """Ingest a batch of records idempotently. A recount batch includes all earlier records."""
        if self.providers.has(load_id):
            return
        self._remember(load_id, records, is_recount)
        loaded_bytes = estimated_bytes(self.addresses.batch(load_id))
        stored_bytes = estimated_bytes(self.addresses.read())
        is_large = (
            loaded_bytes >= LARGE_LOAD * stored_bytes or not self.providers.exists()
        )
        if not self.sites.has(load_id):
            sites = self._all_sites() if is_large else self._affected_sites(load_id)
            _store_members(self.sites, load_id, "site", sites)
        mentions = (
            self._all_mentions(load_id)
            if is_large
            else self._affected_mentions(load_id)
        )
        _store_members(self.providers, load_id, "provider", mentions)

    def members(self) -> DataFrame:
        """Return `current` without `record_key`, with null `previous_entity_id` for kept ids."""
        providers = self.providers.read().withColumn("entity_type", lit("provider"))
        sites = self.sites.read().withColumn("entity_type", lit("site"))
        is_unchanged = col("load") != self.providers.log.live()[-1].batch_id
        return providers.unionByName(sites, allowMissingColumns=True).select(
            "entity_type",
            *MENTION_KEY,
            "record_count",
            "entity_id",
            when(~is_unchanged, col("previous_entity_id")).alias("previous_entity_id"),
            when(is_unchanged, "kept").otherwise(col("change")).alias("change"),
        )

    def current(self) -> DataFrame:
        """Return one row per provider mention and per standardized address, as of the last load."""
        return _with_derived_columns(self.members())

    def view(self, members: DataFrame | None = None) -> DataFrame:
        """Return the denormalized entity view as of the last load, reusing `members` if given."""
        return entity_view(
            self.members() if members is None else members, self.addresses.read()
        )

    def _remember(self, load_id: BatchId, records: DataFrame, is_recount: bool) -> None:
        standardize_records = partial(
            standardize, records, self.abbreviations, count_first=False
        )
        addresses = standardize_records(by=["site_name"])
        mentions = standardize_records(
            by=["npi", "provider_name", "specialty"]
        ).withColumns(
            {NPI: when(has_valid_check_digit(), col("npi")), "name_key": name_key_of()}
        )
        count = F.sum("record_count").alias("record_count")
        specialty = F.min("specialty").alias("specialty")
        run_concurrently(
            self.spark,
            [
                partial(self.addresses.merge, load_id, addresses, [count], is_recount),
                partial(
                    self.mentions.merge,
                    load_id,
                    mentions,
                    [count, specialty],
                    is_recount,
                ),
            ],
        )

    def _all_sites(self) -> DataFrame:
        """Resolve all sites."""
        sites = resolve_sites(self.addresses.read(), self.site_model)
        if not self.sites.exists():
            return _mark_as_new(materialize(sites))
        return materialize(
            _detect_site_changes(sites, _mark_as_existing(self.sites.read()))
        )

    def _affected_sites(self, load_id: BatchId) -> DataFrame:
        """Resolve the load's sites and every entity that shares an address block with them."""
        stored = _mark_as_existing(self.sites.read())
        loaded = materialize(
            _build_site_profiles(self.addresses.batch(load_id)).select(
                STD_SITE, "place"
            )
        )
        block_clusters = _filter_by_keys(
            _with_address_block_keys(stored),
            _with_address_block_keys(loaded),
            ADDRESS_BLOCK_KEY,
        ).select("cluster")
        loaded_clusters = _filter_by_keys(stored, loaded, [STD_SITE]).select("cluster")
        previous = materialize(
            _filter_by_keys(stored, block_clusters.union(loaded_clusters), ["cluster"])
        )
        members = previous.select(STD_SITE).union(loaded.select(STD_SITE))
        sites = resolve_sites(
            _filter_by_keys(self.addresses.read(), members, [STD_SITE]), self.site_model
        )
        resolved = materialize(_detect_site_changes(sites, previous))
        return _add_affected_members(
            resolved, stored.join(resolved, STD_SITE, "left_anti")
        )

    def _all_mentions(self, load_id: BatchId) -> DataFrame:
        """Resolve all provider mentions."""
        sites = self.sites.read()
        if self.providers.exists():
            stored = _mark_as_existing(self.providers.read())
            profiled = profile_mentions(self.mentions.batch(load_id), sites, stored)
            mentions = materialize(_detect_changes(profiled, _MENTION_TRACKED_COLUMNS))
        else:
            mentions = _mark_as_new(
                materialize(profile_mentions(self.mentions.read(), sites))
            )
        return resolve_providers(mentions, mentions, self.provider_model)

    def _affected_mentions(self, load_id: BatchId) -> DataFrame:
        """Resolve the mentions whose entity the load may change."""
        refreshed, remaining = self._split_mentions(load_id)
        changed_keys = _get_blocking_keys(refreshed, col("is_changed")).union(
            refreshed.select("name", "origin.*")
        )
        related = materialize(
            _filter_by_blocking_keys(
                remaining.filter(isnull(NPI)), changed_keys
            ).distinct()
        )
        refreshed = refreshed.drop("origin")
        affected = refreshed.union(related.select(refreshed.columns))

        candidates = _filter_by_blocking_keys(
            remaining.filter(isnotnull(NPI)), _get_blocking_keys(affected, isnull(NPI))
        )
        context = refreshed.select(NPI, *PROFILE_COLUMNS).union(
            materialize(candidates.select(NPI, *PROFILE_COLUMNS))
        )
        resolved = resolve_providers(affected, context, self.provider_model)
        unrelated = null_safe_join(
            remaining, related.select(*MENTION_KEY), MENTION_KEY, "left_anti"
        )
        return _add_affected_members(resolved, unrelated)

    def _split_mentions(self, load_id: BatchId) -> tuple[DataFrame, DataFrame]:
        """Split mentions into those in the load or at changed sites (re-profiled) and the rest.

        If a mention's site or city changed, `origin` holds the previous values.
        """
        loaded = self.mentions.batch(load_id)
        sites = self.sites.batch(load_id)
        stored = _mark_as_existing(self.providers.read())
        # Each loaded mention raises its site's count, so its site is either changed or empty.
        site_ids = materialize(sites.select(STD_SITE))
        empty_site_keys = loaded.filter(_is_empty_site()).select(*MENTION_KEY)
        with_site = stored.filter(~_is_empty_site())
        without_site = stored.filter(_is_empty_site())
        reloaded = null_safe_join(
            without_site, empty_site_keys, MENTION_KEY, "left_semi"
        )
        remaining = skew_join(with_site, site_ids, STD_SITE, "left_anti").union(
            null_safe_join(without_site, empty_site_keys, MENTION_KEY, "left_anti")
        )

        new_location = struct("site", "place.city")
        old_location = struct("old.site", "old.place.city")
        profiled = profile_mentions(loaded, sites, with_site.union(reloaded))
        with_origin = profiled.withColumn(
            "origin", when(old_location != new_location, old_location)
        )
        refreshed = materialize(_detect_changes(with_origin, _MENTION_TRACKED_COLUMNS))
        # With few changed sites, re-filtering stored members is cheaper than materializing them.
        return refreshed, (
            remaining if fits_broadcast(site_ids) else materialize(remaining)
        )


def resolve_sites(addresses: DataFrame, model: MatchWeights) -> DataFrame:
    """Return each non-empty `std_site_id` with its `place` profile and assigned `cluster`."""
    site_profiles = materialize(_build_site_profiles(addresses))
    # An address without a street is too ambiguous to match any other address.
    is_missing_street = isnull("place.street")
    sites = materialize(
        site_profiles.groupBy(STD_SITE).agg(
            F.min("place").alias("place"), F.sum("record_count").alias("record_count")
        )
    )
    places = (
        skew_join(site_profiles.drop("place"), sites.drop("record_count"), STD_SITE)
        .groupBy("place", "name")
        .agg(F.sum("record_count").alias("uses"))
        .groupBy("place")
        .agg(most_frequent("name", "uses").alias("name"))
    )
    profile = col("place").withField("name", col("name")).alias("profile")
    blocks = materialize(
        _with_address_block_keys(places)
        .select(*ADDRESS_BLOCK_KEY, "place.street", profile)
        .dropna()
    )
    left, right = [
        blocks.toDF(*ADDRESS_BLOCK_KEY, f"street_{s}", f"profile_{s}")
        for s in ("a", "b")
    ]
    matches = (
        edit_distance_join(left, right, ADDRESS_BLOCK_KEY, ("street_a", "street_b"))
        .filter(col("profile_a") < col("profile_b"))
        .withColumns(
            {
                s: _hash_fields(col(f"profile_{s}").dropFields("name"))
                for s in ("a", "b")
            }
        )
        .withColumns(
            {
                f"level_{c}": v
                for c, v in compare_sites("profile_a", "profile_b").items()
            }
        )
        .select("a", "b", *[col(f"level_{c}").alias(c) for c in SITE_COMPARISONS])
        .filter(model.probability() >= SITE_THRESHOLD)
    )
    place_id = when(is_missing_street, col(STD_SITE)).otherwise(_hash_fields("place"))
    nodes = sites.withColumn("place_id", place_id)
    return with_component(nodes, "place_id", matches, "cluster").drop("place_id")


def profile_mentions(
    mentions: DataFrame, sites: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Build `PROFILE_COLUMNS` for mentions with an NPI or name whose site is in `sites` or empty.

    `stored` members are included as mentions, with their previous values in the `old` struct.
    """
    places = sites.select(STD_SITE, "place", col("cluster").alias("site"))
    df = mentions.dropna(how="all", subset=[NPI, "name_key"])
    df = df.withColumn("specialty", specialty_profile("specialty"))
    if stored is not None:
        old = stored.select(
            *MENTION_KEY,
            struct(*_MENTION_TRACKED_COLUMNS, *_PREVIOUS_COLUMNS).alias("old"),
        )
        df = df.unionByName(old, allowMissingColumns=True)
    with_site = skew_join(df.filter(~_is_empty_site()), places, STD_SITE)
    without_site = df.filter(_is_empty_site())
    if stored is not None:
        # Merge old and new rows after the site join so that both steps share one shuffle.
        with_site = _merge_loaded_and_stored(with_site)
        without_site = _merge_loaded_and_stored(without_site)
    combined = with_site.unionByName(without_site, allowMissingColumns=True)
    name = empty_to_null(concat_ws(" ", "person.given", "person.surname"))
    return (
        with_person_profile(combined, "name_key")
        .withColumn("name", name)
        .drop("person")
    )


def resolve_providers(
    mentions: DataFrame, context: DataFrame, model: MatchWeights
) -> DataFrame:
    """Assign a `cluster` to profiled mentions, matching those without an NPI against `context`."""
    scored = (
        candidate_pairs(mentions, context)
        .withColumns(compare_providers("observed", "candidate"))
        .withColumn("distance", 1 - model.probability())
        .filter(col("distance") <= 1 - MATCH_THRESHOLD)
    )
    best_matches = select_unique_best_match(
        scored, ["observed_site", "observed_name"], NPI
    )
    matched_npis = best_matches.drop("distance").toDF("site", "name", "matched_npi")
    fallback_cluster = concat_ws(
        "|", coalesce("name", "name_key"), coalesce("site", STD_SITE)
    )
    without_npi = skew_join(
        mentions.filter(isnull(NPI)), matched_npis, ["site", "name"], "left"
    ).select(
        *mentions.columns, coalesce("matched_npi", fallback_cluster).alias("cluster")
    )
    with_npi = mentions.filter(isnotnull(NPI)).withColumn("cluster", col(NPI))
    return with_npi.union(materialize(without_npi))


def candidate_pairs(mentions: DataFrame, context: DataFrame) -> DataFrame:
    """Pair each name and site without an NPI with the NPIs in `context` that could match best.

    A candidate is either at the same site, with a name within edit distance 2 or the same initial
    and surname, or has the same name in the same city, building or unit.

    Candidates with the same block, name and specialty score equally, except for those that also
    appear in a narrower block. Only their minimum and maximum NPI are kept, which is enough to
    distinguish a unique best match from a tie and limits a common name to a few pairs per site.
    """

    def build_join_side(prefix: str, df: DataFrame, block: Column) -> DataFrame:
        keyed = df.withColumns(
            {"block": block, "place": col("place").dropFields("street")}
        )
        id_column = NPI if prefix == "candidate" else col("site").alias("observed_site")
        comparison_columns = [
            col(c).alias(f"{prefix}_{c}") for c in ("name", "specialty", "place")
        ]
        return keyed.select("block", id_column, *comparison_columns)

    def split_join_sides(df: DataFrame, block: Column) -> tuple[DataFrame, DataFrame]:
        observed = df.filter(isnull(NPI))
        candidates = df.filter("is_extreme")
        return build_join_side("observed", observed, block), build_join_side(
            "candidate", candidates, block
        )

    profiles = materialize(_build_person_profiles(mentions, context))
    name_columns = ("observed_name", "candidate_name")
    fuzzy_pairs = edit_distance_join(
        *split_join_sides(profiles, col("site")), ["block"], name_columns
    ).drop("distance")
    short_name_pairs = skew_join(
        *split_join_sides(
            profiles.filter("has_variant"), concat("site", lit("|"), _short_name())
        ),
        "block",
        where=col("observed_name") != col("candidate_name"),
    )

    same_name_profiles = materialize(_find_same_name_candidates(profiles)).withColumn(
        "block", explode(_town_block_keys())
    )
    npi_place = struct(NPI, "place")
    min_max_npis = (
        same_name_profiles.dropna(subset=[NPI, "block"])
        .groupBy("block", "name", "specialty")
        .agg(array_distinct(array(F.min(npi_place), F.max(npi_place))).alias("holders"))
    )
    same_city_pairs = skew_join(
        build_join_side(
            "observed", same_name_profiles.filter(isnull(NPI)), col("block")
        ),
        build_join_side(
            "candidate", min_max_npis.select("*", inline("holders")), col("block")
        ),
        "block",
    )
    person_columns = {
        f"{s}_person": _person(f"{s}_name") for s in ("observed", "candidate")
    }
    return (
        fuzzy_pairs.unionByName(short_name_pairs)
        .unionByName(same_city_pairs)
        .withColumns(person_columns)
    )


def entity_view(members: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return one row of golden values per provider entity and site entity that share a record.

    Providers use their most frequent name, and sites their most frequent name and address variant.
    """
    provider_key = "provider_entity_id"
    site_key = "site_entity_id"
    mentions = members.filter("entity_type = 'provider'").withColumnRenamed(
        "entity_id", provider_key
    )
    site_ids = members.filter("entity_type = 'site'").selectExpr(
        STD_SITE, f"entity_id AS {site_key}"
    )
    count = F.sum("record_count").alias("record_count")

    providers = (
        repartition_unless_skewed(mentions, provider_key)
        .groupBy(provider_key, "name_key")
        .agg(count, F.min(NPI).alias(NPI))
        .groupBy(provider_key)
        .agg(
            F.min(NPI).alias(NPI),
            most_frequent("name_key", "record_count").alias("name_key"),
        )
    )
    top_by_count = partial(first_by, -col("record_count"))
    top_variants = addresses.groupBy(STD_SITE).agg(
        top_by_count("site_name", where=isnotnull("site_name")).alias("name"),
        top_by_count(*ADDRESS_FIELDS).alias("address"),
    )
    sites = (
        top_variants.join(site_ids, STD_SITE)
        .groupBy(site_key)
        .agg(
            F.min("name")["site_name"].alias("site_name"),
            *[F.min("address")[field].alias(field) for field in ADDRESS_FIELDS],
        )
    )
    links = materialize(
        skew_join(mentions, site_ids, STD_SITE)
        .groupBy(provider_key, site_key)
        .agg(count)
    )
    return skew_join(
        skew_join(links, providers, provider_key), sites, site_key, keys_like=links
    )


def probabilistic_mastering(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train both match models on data steward labels, then resolve two loads split at `cutoff`.

    Returns the entity of every provider mention and standardized address after the second load, and
    how its id changed since the first. The denormalized view is written to `entity_view`. A later
    run with the same output folder processes newly arrived records as an incremental load.
    """
    inputs = Inputs(spark, data_dir)
    folder = job_folder(spark, out_dir)
    abbreviations = inputs.abbreviations()

    def train_model(
        kind: str, patterns: DataFrame, comparisons: list[str]
    ) -> MatchWeights:
        model = fit_supervised(
            patterns.dropna(subset="is_match"), comparisons, "is_match"
        )
        model.save(spark, f"{folder}/{kind}_model")
        return model

    provider_pairs = provider_patterns(inputs.table("provider_match_reviews"))
    site_pairs = site_patterns(inputs.table("site_match_reviews"), abbreviations)
    models = run_concurrently(
        spark,
        [
            partial(train_model, "provider", provider_pairs, list(PROVIDER_LEVELS)),
            partial(train_model, "site", site_pairs, list(SITE_COMPARISONS)),
        ],
    )
    resolver = EntityResolver(spark, folder, *models, abbreviations)
    records = inputs.records()
    is_later = col("ingest_ts") >= utc_midnight(cutoff)
    for batch in LoadLog(spark, f"{folder}/loads").batches(records, is_later):
        resolver.load(batch.number, records.filter(batch.holds), batch.is_recount)
    members = materialize(resolver.members())
    write_table(resolver.view(members), f"{folder}/entity_view")
    return _with_derived_columns(members)


def _store_members(
    table: UpsertTable, load_id: BatchId, kind: str, members: DataFrame
) -> None:
    """Assign entity ids and upsert changed rows. `members` must contain complete clusters."""
    id_seed = concat_ws("|", lit(str(load_id)), lit(kind), "cluster")
    with_ids = carry_over_ids(members, None, substring(sha2(id_seed, 256), 1, 32))
    changed = with_ids.filter(
        "is_changed OR cluster != previous_cluster OR change != 'kept'"
    )
    replaced_id = nullif("previous_entity_id", "entity_id")
    updates = changed.withColumns(
        {"previous_entity_id": replaced_id, "load": lit(str(load_id))}
    )
    table.upsert(load_id, updates.drop("is_changed", "previous_cluster"))


def _add_affected_members(resolved: DataFrame, remaining: DataFrame) -> DataFrame:
    """Add the `remaining` members of each resolved member's current and previous cluster."""
    clusters = resolved.select(
        explode(array("cluster", "previous_cluster")).alias("cluster")
    )
    affected = _filter_by_keys(
        remaining.select(resolved.columns), clusters, ["cluster"]
    )
    return resolved.union(materialize(affected))


def _mark_as_existing(stored: DataFrame) -> DataFrame:
    """Mark stored members as unchanged and record their cluster and id as the previous values."""
    previous_columns = dict(
        zip(_PREVIOUS_COLUMNS, (col("cluster"), col("entity_id"))),
        is_changed=lit(False),
    )
    return stored.withColumns(previous_columns).drop("entity_id", "change", "load")


def _mark_as_new(resolved: DataFrame) -> DataFrame:
    previous_columns = dict.fromkeys(_PREVIOUS_COLUMNS, lit(None).cast("string"))
    return resolved.withColumns({**previous_columns, "is_changed": lit(True)})


def _detect_changes(members: DataFrame, tracked_columns: Sequence[str]) -> DataFrame:
    """Replace `old` with the previous cluster and id, and flag changes in `tracked_columns`."""
    is_changed = struct(*tracked_columns) != struct(
        *[f"old.{column}" for column in tracked_columns]
    )
    previous_columns = [f"old.{column}" for column in _PREVIOUS_COLUMNS]
    return members.select("*", *previous_columns, is_changed.alias("is_changed")).drop(
        "old"
    )


def _detect_site_changes(sites: DataFrame, previous: DataFrame) -> DataFrame:
    old = previous.select(
        STD_SITE, struct(*_SITE_TRACKED_COLUMNS, *_PREVIOUS_COLUMNS).alias("old")
    )
    return _detect_changes(sites.join(old, STD_SITE, "left"), _SITE_TRACKED_COLUMNS)


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join `df` to `keys_df`, materializing the keys so that a small set can be broadcast."""
    distinct_keys = materialize(keys_df.select(*keys).dropna().distinct())
    return df.join(distinct_keys, list(keys), "left_semi").select(df.columns)


def _get_blocking_keys(mentions: DataFrame, include_name: Column) -> DataFrame:
    """Select each mention's `site` and `city`, and its `name` where `include_name` is true."""
    return mentions.select(
        when(include_name, col("name")).alias("name"), "site", "place.city"
    )


def _filter_by_blocking_keys(mentions: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the (name, site) groups that share a site, or a name and city, with `keys_df`."""
    city_matches = _filter_by_keys(
        mentions.select("name", "site", "place.city"), keys_df, ["name", "city"]
    )
    return _filter_by_keys(mentions, keys_df, ["site"]).union(
        _filter_by_keys(mentions, city_matches, ["name", "site"])
    )


def _is_empty_site() -> Column:
    return col(STD_SITE) == EMPTY_SITE_ID


def _merge_loaded_and_stored(df: DataFrame) -> DataFrame:
    """Merge each mention's loaded and stored rows, keeping the old values if it was not loaded."""
    value_columns = ("record_count", "specialty")
    keys = df.drop(*value_columns, "old").columns
    merged = df.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in (*value_columns, "old")]
    )
    is_loaded = isnotnull("record_count")
    return merged.withColumns(
        {
            name: when(is_loaded, col(name)).otherwise(col("old")[name])
            for name in value_columns
        }
    )


def _build_site_profiles(addresses: DataFrame) -> DataFrame:
    profiled = with_site_profile(
        addresses.filter(col(STD_SITE) != EMPTY_SITE_ID), "site_name"
    )
    place = struct(*[col("profile")[part].alias(part) for part in PLACE_PARTS])
    return profiled.select(
        STD_SITE, place.alias("place"), "profile.name", "record_count"
    )


def _with_address_block_keys(places: DataFrame) -> DataFrame:
    """Add blocking keys for both postal area and city, so a match is found if either is wrong."""
    towns = array(
        concat(lit("area "), "place.area"), concat(lit("city "), "place.city")
    )
    unit = coalesce("place.unit", lit("")).alias("unit")
    return places.select("*", explode(towns).alias("town"), "place.house", unit)


def _build_person_profiles(mentions: DataFrame, context: DataFrame) -> DataFrame:
    """Build a profile per site, name and NPI from `mentions` without an NPI and `context` with one.

    `is_extreme` flags the minimum and maximum NPI per site, name and specialty. `has_variant` flags
    profiles whose initial and surname match several names at the site, at least one without an NPI.
    """
    without_npi = mentions.filter(isnull(NPI))
    with_npi = context.filter(isnotnull(NPI))
    combined = without_npi.select(NPI, *PROFILE_COLUMNS).union(
        with_npi.select(NPI, *PROFILE_COLUMNS)
    )
    profiles = (
        repartition_unless_skewed(combined.dropna(subset=["name", "site"]), "site")
        .groupBy("site", "name", NPI)
        .agg(F.min("specialty").alias("specialty"), F.min("place").alias("place"))
    )
    profile_window = Window.partitionBy("site", "name", "specialty")
    variant_window = Window.partitionBy("site", coalesce(_short_name(), "name"))
    is_extreme = col(NPI).isin(
        F.min(NPI).over(profile_window), F.max(NPI).over(profile_window)
    )
    names_differ = F.min("name").over(variant_window) != F.max("name").over(
        variant_window
    )
    has_variant = names_differ & bool_or(isnull(NPI)).over(variant_window)
    return profiles.withColumns({"is_extreme": is_extreme, "has_variant": has_variant})


def _find_same_name_candidates(profiles: DataFrame) -> DataFrame:
    """Keep the (name, city) groups that may contain candidates missed by blocking on site.

    `bearers` counts the group's profiles with an NPI. Hash collisions only retain extra rows.
    """
    keyed = profiles.filter(isnotnull("place.city"))
    keyed = keyed.withColumn("name_hash", xxhash64("name", "place.city"))
    has_extra_candidates = (F.min("site") != F.max("site")) | bool_or(
        ~col("is_extreme")
    )
    is_eligible = bool_or(isnull(NPI)) & bool_or(isnotnull(NPI)) & has_extra_candidates
    name_stats = keyed.groupBy("name_hash").agg(
        is_eligible.alias("is_open"), F.count(NPI).alias("bearers")
    )
    return skew_join(
        keyed, materialize(name_stats.filter("is_open").drop("is_open")), "name_hash"
    )


def _person(name: str) -> Column:
    """Parse a mention's name column back into a struct of given name and surname."""
    given = when(col(name).contains(" "), substring_index(name, " ", 1))
    return struct(given.alias("given"), substring_index(name, " ", -1).alias("surname"))


def _short_name() -> Column:
    person = _person("name")
    return concat(substring(person["given"], 1, 1), lit(" "), person["surname"])


def _town_block_keys() -> Column:
    """Return a name's city block key, plus building and unit keys if min/max may omit an NPI."""
    separator = lit("|")
    city_key = concat("place.city", separator, "name")
    building_key = concat(city_key, separator, "place.house")
    unit_key = concat(building_key, separator, coalesce("place.unit", lit("")))
    return when(col("bearers") > 2, array(city_key, building_key, unit_key)).otherwise(
        array(city_key)
    )


def _with_derived_columns(members: DataFrame) -> DataFrame:
    """Derive the `record_key` and `previous_entity_id` values omitted by `EntityResolver.members`."""
    mention_hash, site_hash = [
        _hash_fields(struct("entity_type", *key)) for key in (MENTION_KEY, [STD_SITE])
    ]
    key = (
        when(col("entity_type") == "site", site_hash)
        .otherwise(mention_hash)
        .alias("record_key")
    )
    keyed = members.select("entity_type", key, *members.drop("entity_type").columns)
    unchanged_id = when(col("change") == "kept", col("entity_id"))
    return keyed.withColumn(
        "previous_entity_id", coalesce(unchanged_id, "previous_entity_id")
    )


def _hash_fields(fields: Column | str) -> Column:
    return sha1(to_json(fields))
