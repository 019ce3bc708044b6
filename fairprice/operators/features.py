"""Item feature extraction.

All per-listing features are computed in one projection over the ingested
listings (see :mod:`fairprice.functions.items`); the only shuffle is the
per-category 95th percentile of explicit modifier counts behind the
open-slot estimate, a grouped aggregate whose result (one row per category)
is broadcast back.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairprice.functions import items as I
from fairprice.functions.text import bool01
from fairprice.operators.quantiles import histogram_quantiles
from fairprice.sources.tables import small

# Dictionary features that replace the property damage averages of the same
# channel before damage per second is derived.
DPS_STAT_FEATURES = {"fire_avg": "fire_damage", "lightning_avg": "lightning_damage"}

REQUIREMENT_FEATURES = [n for n, _ in I.REQUIREMENT_RULES]
PROPERTY_FEATURES = [n for n, _ in I.PROPERTY_RULES]
PROPERTY_KEPT = ["crit_chance", "quality", "armor", "evasion", "energy_shield"]
SUMMARY_FEATURES = ["implicit_mod_count", "explicit_mod_count", "highest_explicit_tier_num",
                    "highest_explicit_level", "other_mods_count", "other_mods_avg_value",
                    "other_mods_avg_level"]
FLAG_FEATURES = ["is_corrupted", "is_unmodifiable", "is_duplicated", "socket_count", "ilvl"]
DPS_FEATURES = ["pdps", "fdps", "cdps", "ldps", "chaos_dps"]
DPS_CHANNELS = {"pdps": "phys_avg", "fdps": "fire_avg", "cdps": "cold_avg",
                "ldps": "lightning_avg", "chaos_dps": "chaos_avg"}

# Feature columns of the base table, in order.
BASE_FEATURES = (
    ["ilvl", "socket_count"] + REQUIREMENT_FEATURES + PROPERTY_KEPT
    + ["implicit_mod_count", "explicit_mod_count", "highest_explicit_tier_num",
       "highest_explicit_level", "other_mods_count", "other_mods_avg_value",
       "other_mods_avg_level"]
    + I.TEXT_FEATURES
    + ["is_corrupted", "is_unmodifiable", "is_duplicated"]
    + DPS_FEATURES + ["open_slots_est"]
)
METADATA = ["category", "rarity", "unique_name"]
TARGETS = ["price", "log_price"]

SLOT_QUANTILE = 0.95
MAX_DICTIONARY = 10_000


def stat_features(stat_dictionary: DataFrame) -> dict[str, list[str]]:
    """``{feature: [stat ids]}`` from the stat dictionary (a small input)."""
    rows = stat_dictionary.select("stat_id", "feature").limit(MAX_DICTIONARY + 1).collect()
    if len(rows) > MAX_DICTIONARY:
        raise ValueError("stat dictionary is larger than expected")
    out: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r["feature"], r["stat_id"])):
        out.setdefault(r["feature"], []).append(r["stat_id"])
    return out


def with_unique_name(df: DataFrame, unique_bases: DataFrame) -> DataFrame:
    """``unique_name``: the mapped name for known base types, else the base
    type, ``Unknown`` when it is null or empty.  No trimming or case folding."""
    ub = unique_bases.select(F.col("base_type").alias("_bt"), F.col("unique_name").alias("_un"))
    j = df.join(small(ub), df["base_type"] == F.col("_bt"), "left")
    name = (F.when(F.col("_un").isNotNull(), F.col("_un"))
            .when(F.col("base_type").isNull() | (F.col("base_type") == ""), F.lit("Unknown"))
            .otherwise(F.col("base_type")))
    return j.withColumn("unique_name", name).drop("_bt", "_un")


def parse_blocks(listings: DataFrame, stat_feats: dict[str, list[str]]) -> DataFrame:
    """Add the parsed attribute and modifier arrays ``_props``, ``_reqs`` and
    ``_mods`` to listings that still carry their ``item`` block."""
    known = sorted({s for ids in stat_feats.values() for s in ids})
    return (listings
            .withColumn("_props", I.attributes(F.col("item.properties")))
            .withColumn("_reqs", I.attributes(I.requirements_block(F.col("item"))))
            .withColumn("_mods", I.classify_modifiers(I.modifiers(F.col("item.extended")), known)))


def raw_features(listings: DataFrame, stat_feats: dict[str, list[str]],
                 property_rules=I.PROPERTY_RULES,
                 level_keywords: list[str] = I.LEVEL_KEYWORDS) -> DataFrame:
    """Every per-listing feature before slot estimation and clean-up:
    requirement and property pivots (including the damage averages and
    attack rate), modifier summary, text features, flags, known-stat sums
    (``stat_<feature>`` and ``has_<feature>``) and damage per second.

    ``property_rules`` and ``level_keywords`` select the feature profile
    (the older profile reads no cast rate and knows bow gems)."""
    mods = F.col("_mods")
    # Arrays that several features read are columns of their own, so that each
    # is made once.
    p = parse_blocks(listings, stat_feats).withColumn("_texts", I.text_modifiers(mods, level_keywords)).select(
        "*", I.tag_attributes(F.col("_props"), property_rules).alias("_prop_tags"),
        I.tag_attributes(F.col("_reqs"), I.REQUIREMENT_RULES).alias("_req_tags"),
        F.filter(mods, lambda m: m["kind"] == "explicit").alias("_explicit"),
        I.other_pool(mods, F.col("_texts")).alias("_pool"), I.text_values(F.col("_texts")).alias("_text_values"),
        I.known_magnitudes(mods).alias("_known"))
    explicit, pool = F.col("_explicit"), F.col("_pool")
    n_pool = F.size(pool)
    cols: dict[str, F.Column] = {}
    cols.update(I.pivot_attributes(F.col("_req_tags"), I.REQUIREMENT_RULES))
    cols.update(I.pivot_attributes(F.col("_prop_tags"), property_rules))
    cols["implicit_mod_count"] = (F.size(mods) - F.size(explicit)).cast("double")
    cols["explicit_mod_count"] = F.size(explicit).cast("double")
    cols["highest_explicit_tier_num"] = F.greatest(
        F.coalesce(F.array_max(explicit["tier_num"]), F.lit(0)),
        F.lit(0)).cast("double")
    cols["highest_explicit_level"] = F.greatest(
        F.coalesce(F.array_max(explicit["level"]), F.lit(0)),
        F.lit(0)).cast("double")
    cols["other_mods_count"] = n_pool.cast("double")
    cols["other_mods_avg_value"] = F.when(n_pool > 0, F.aggregate(
        pool, F.lit(0.0), lambda a, e: a + e["value"]) / n_pool).otherwise(F.lit(0.0))
    cols["other_mods_avg_level"] = F.when(n_pool > 0, F.aggregate(
        pool, F.lit(0.0), lambda a, e: a + e["level"]) / n_pool).otherwise(F.lit(0.0))
    cols.update(I.text_feature_sums(F.col("_text_values"), I.text_features(level_keywords)))
    cols["is_corrupted"] = bool01(F.col("corrupted"))
    cols["is_unmodifiable"] = bool01(F.col("unmodifiable"))
    cols["is_duplicated"] = bool01(F.col("duplicated"))
    cols["socket_count"] = F.coalesce(F.size(F.col("item.sockets")), F.lit(0)).cast("double")
    cols["ilvl_f"] = F.coalesce(F.col("ilvl").cast("double"), F.lit(0.0))
    for feature, (value, present) in I.stat_sums(F.col("_known"), stat_feats).items():
        cols[f"stat_{feature}"] = value
        cols[f"has_{feature}"] = present
    out = p.select("*", *[c.alias(n) for n, c in cols.items()])
    # Damage per second, with fire and lightning taken from the known stats
    # when the listing has them.
    inputs = {}
    for channel in DPS_CHANNELS.values():
        stat = DPS_STAT_FEATURES.get(channel)
        if stat is not None and stat in stat_feats:
            inputs[channel] = F.when(F.col(f"has_{stat}"), F.col(f"stat_{stat}")) \
                .otherwise(F.col(channel))
        else:
            inputs[channel] = F.col(channel)
    dps = {name: F.when(F.col("aps") > 0, F.col("aps") * inputs[ch]).otherwise(F.lit(0.0))
           for name, ch in DPS_CHANNELS.items()}
    return (out.select("*", *[c.alias(n) for n, c in dps.items()])
            .drop("_props", "_reqs", "_mods", "_prop_tags", "_req_tags", "_explicit", "_pool", "_texts", "_text_values",
                  "_known"))


# --------------------------------------------------------------------------
# Open slots
# --------------------------------------------------------------------------

def explicit_counts(listings: DataFrame) -> DataFrame:
    """What :func:`fit_slot_caps` reads, for listings whose other features are not needed."""
    count = I.explicit_count(F.col("item.extended")).cast("double")
    return listings.select("category", count.alias("explicit_mod_count"))


def fit_slot_caps(features: DataFrame, quantile: float = SLOT_QUANTILE,
                  key: str = "category") -> DataFrame:
    """``(key, cap)``: the group's 95th percentile of explicit modifier
    counts (a null key is its own group).  Counts take few values, so the
    exact percentile comes from a per-group histogram in one pass."""
    caps = histogram_quantiles(features, [key], "explicit_mod_count", [quantile])
    return caps.select(key, F.col("q")[0].alias("cap"))


def apply_slot_caps(features: DataFrame, caps: DataFrame, key: str = "category") -> DataFrame:
    """Add ``cap`` and ``open_slots_est`` from stored caps keyed by ``key``."""
    c = caps.select(F.col(key).alias("_cat"), F.col("cap"))
    j = features.join(small(c), features[key].eqNullSafe(F.col("_cat")), "left").drop("_cat")
    blocked = (F.col("is_corrupted") == 1) | (F.col("is_unmodifiable") == 1)
    slots = F.when(blocked, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.coalesce(F.col("cap") - F.col("explicit_mod_count"), F.lit(0.0))))
    return j.withColumn("open_slots_est", slots)


# --------------------------------------------------------------------------
# Targets and the base table
# --------------------------------------------------------------------------

def with_targets(df: DataFrame) -> DataFrame:
    price = F.coalesce(F.col("amount_in_base"), F.lit(0.0))
    return (df.withColumn("price", price)
            .withColumn("log_price", F.log1p(F.greatest(price, F.lit(0.0)))))


def finite_or_zero(c: F.Column) -> F.Column:
    """Infinity, NaN and null become 0."""
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")), F.lit(0.0)).otherwise(c)


def base_table(listings: DataFrame, stat_feats: dict[str, list[str]],
               unique_bases: DataFrame, caps: DataFrame | None = None,
               extra_features: list[str] | None = None,
               hooks: list | None = None, keep: list[str] | None = None) -> DataFrame:
    """One numeric feature row per ingested listing: ``id``, metadata, the
    base features (plus ``extra_features``), ``price`` and ``log_price``.

    ``caps`` are stored open-slot caps; when omitted they are fitted on
    ``listings``.  ``hooks`` are ``DataFrame -> DataFrame`` steps applied
    after parsing and before damage per second is derived.  ``keep`` lists
    listing columns carried through unchanged.
    """
    raw = raw_features_with_hooks(listings, stat_feats, hooks)
    return feature_rows(raw, unique_bases, caps, extra_features, keep)


def feature_rows(raw: DataFrame, unique_bases: DataFrame, caps: DataFrame | None = None,
                 extra_features: list[str] | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """The base-table projection of already parsed raw features."""
    if caps is None:
        caps = fit_slot_caps(raw)
    f = apply_slot_caps(raw, caps)
    f = with_targets(with_unique_name(f, unique_bases))
    feats = BASE_FEATURES + list(extra_features or [])
    return f.select("id", *METADATA,
                    *[finite_or_zero(F.col("ilvl_f" if n == "ilvl" else n)).alias(n) for n in feats],
                    *TARGETS, *(keep or []))


def raw_features_with_hooks(listings: DataFrame, stat_feats: dict[str, list[str]],
                            hooks: list | None = None) -> DataFrame:
    """Raw features with user hooks run between parsing and DPS."""
    if not hooks:
        return raw_features(listings, stat_feats)
    before = raw_features(listings, stat_feats).drop(*DPS_FEATURES)
    for hook in hooks:
        before = hook(before)
    dps = {name: F.when(F.col("aps") > 0, F.col("aps") * _dps_input(ch, stat_feats))
           .otherwise(F.lit(0.0)) for name, ch in DPS_CHANNELS.items()}
    return before.select("*", *[c.alias(n) for n, c in dps.items()])


def _dps_input(channel: str, stat_feats: dict[str, list[str]]) -> F.Column:
    stat = DPS_STAT_FEATURES.get(channel)
    if stat is not None and stat in stat_feats:
        return F.when(F.col(f"has_{stat}"), F.col(f"stat_{stat}")).otherwise(F.col(channel))
    return F.col(channel)


def known_stat_columns(stat_feats: dict[str, list[str]]) -> list[str]:
    """Dictionary features that become feature columns (all but the two
    that feed damage per second)."""
    return [f for f in stat_feats if f not in DPS_STAT_FEATURES.values()]


# --------------------------------------------------------------------------
# Long-form views
# --------------------------------------------------------------------------

def attribute_rows(listings: DataFrame) -> DataFrame:
    """One row per property (block ``property``) and requirement (block
    ``requirement``) element with its cleaned label and values."""
    props = listings.select("id", F.lit("property").alias("block"),
                            F.explode(I.attributes(F.col("item.properties"))).alias("a"))
    reqs = listings.select("id", F.lit("requirement").alias("block"),
                           F.explode(I.attributes(I.requirements_block(F.col("item")))).alias("a"))
    return props.unionByName(reqs).select(
        "id", "block", F.col("a.pos").cast("int").alias("pos"), F.col("a.label").alias("label"),
        F.col("a.value_text").alias("value_text"), F.col("a.value_num").alias("value_num"))


def modifier_rows(listings: DataFrame) -> DataFrame:
    """One row per implicit or explicit modifier object."""
    return (listings.select("id", F.explode(I.modifiers(F.col("item.extended"))).alias("m"))
            .select("id", F.col("m.kind").alias("kind"), F.col("m.pos").cast("int").alias("pos"),
                    F.col("m.name").alias("name"), F.col("m.tier_num").alias("tier_num"),
                    F.col("m.level").alias("level"), F.col("m.n_mags").cast("int").alias("magnitudes")))


def stat_rows(raw: DataFrame, stat_feats: dict[str, list[str]]) -> DataFrame:
    """One row per listing and dictionary feature: summed value and presence."""
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f"stat_{f}").alias("value"),
                        F.col(f"has_{f}").alias("present")) for f in stat_feats]
    return raw.select("id", F.explode(F.array(*entries)).alias("e")).select("id", "e.*")


def segment_list(rarity: F.Column, category: F.Column, unique_name: F.Column) -> F.Column:
    """A listing's model segments: ``craftables`` and ``category_<category>``
    for craftable listings, ``unique_<unique_name>`` for unique ones (none
    for the name ``Unknown``).  Null rarity counts as craftable."""
    unique = F.lower(rarity).eqNullSafe(F.lit("unique"))
    segs = F.array(
        F.when(~unique, F.lit("craftables")),
        F.when(~unique & category.isNotNull(), F.concat(F.lit("category_"), category)),
        F.when(unique & (unique_name != "Unknown"), F.concat(F.lit("unique_"), unique_name)))
    return F.filter(segs, lambda s: s.isNotNull())


def by_segment(df: DataFrame) -> DataFrame:
    """Each listing once for each of its segments, named in ``segment``."""
    segs = segment_list(F.col("rarity"), F.col("category"), F.col("unique_name"))
    return df.select("*", F.explode(segs).alias("segment"))


def segments(df: DataFrame) -> DataFrame:
    """``(id, segment)``, one row per listing and segment."""
    return by_segment(df).select("id", "segment")


def min_support_segments(listings: DataFrame, min_rows: int = 5) -> DataFrame:
    """Category segments for every listing plus ``unique_<category>_<type
    line>`` for unique listings whose group has at least ``min_rows``."""
    unique = F.lower(F.col("rarity")) == "unique"
    groups = (listings.where(unique).groupBy("category", "type_line")
              .agg(F.count("*").alias("_n")).where(F.col("_n") >= min_rows))
    g = groups.select(F.col("category").alias("_c"), F.col("type_line").alias("_t"), F.lit(True).alias("_ok"))
    j = listings.join(small(g), (listings["category"] == F.col("_c")) & (listings["type_line"] == F.col("_t")), "left")
    segs = F.array(
        F.when(F.col("category").isNotNull(), F.concat(F.lit("category_"), F.col("category"))),
        F.when(unique & F.col("_ok"),
               F.concat(F.lit("unique_"), F.col("category"), F.lit("_"), F.col("type_line"))))
    return (j.select("id", F.explode(segs).alias("segment")).where(F.col("segment").isNotNull()))


# --------------------------------------------------------------------------
# One-hot encoding of descriptive columns
# --------------------------------------------------------------------------

MAX_LEVELS = 10_000


def onehot(df: DataFrame, columns: list[str]) -> tuple[DataFrame, dict[str, list[str]]]:
    """Add ``<column>_<value>`` 0/1 columns for each lower-cased value of
    each column and return the families.  Levels are a bounded dimension
    (rarities, categories); the distinct values are fetched once and
    checked against a bound.  A null value leaves all columns of its family at 0."""
    families: dict[str, list[str]] = {}
    out = df
    for c in columns:
        levels = (df.select(F.lower(F.col(c)).alias("v")).where(F.col("v").isNotNull())
                  .distinct().limit(MAX_LEVELS + 1).collect())
        if len(levels) > MAX_LEVELS:
            raise ValueError(f"{c} has more levels than a one-hot family allows")
        values = sorted(r["v"] for r in levels)
        names = []
        for v in values:
            name = f"{c}_{re.sub(r'[^a-z0-9]+', '_', v).strip('_')}"
            names.append(name)
            out = out.withColumn(name, F.coalesce(F.lower(F.col(c)) == v, F.lit(False)).cast("double"))
        families[f"{c}_"] = sorted(names)
    return out, families


# --------------------------------------------------------------------------
# Feature hooks
# --------------------------------------------------------------------------

FULL_QUALITY = 20.0


def quality_normalized_damage(df: DataFrame) -> DataFrame:
    """Feature hook: physical damage as it would be at 20% quality.

    Traders compare weapons at full quality, since quality is cheap to add;
    physical damage scales with ``1 + quality / 100``.  Items already at or
    above full quality keep their damage."""
    q = F.greatest(F.col("quality"), F.lit(0.0))
    factor = F.when(q < FULL_QUALITY, (1.0 + FULL_QUALITY / 100.0) / (1.0 + q / 100.0)).otherwise(F.lit(1.0))
    return df.withColumn("phys_avg", F.col("phys_avg") * factor)


# --------------------------------------------------------------------------
# Older feature profile
# --------------------------------------------------------------------------

LEGACY_RAW_CHANNELS = ["aps", "phys_avg", "fire_avg", "cold_avg", "lightning_avg", "chaos_avg"]


def legacy_features(listings: DataFrame, stat_feats: dict[str, list[str]],
                    compute_dps: bool = True) -> tuple[DataFrame, list[str]]:
    """The older feature profile: no flag columns, attack rate only (no cast
    rate), bow gems among the level keywords; with ``compute_dps`` the
    per-channel damage per second replaces the rate and raw channels,
    otherwise the raw channels are kept.  Open slots count only for items
    that are neither corrupted nor unmodifiable.  It needs no prices, so it
    runs on landed documents alone.  Returns the table and its feature
    columns (constant columns are pruned by the caller)."""
    raw = raw_features(listings, stat_feats, I.LEGACY_PROPERTY_RULES, I.LEGACY_LEVEL_KEYWORDS)
    caps = fit_slot_caps(raw)
    f = apply_slot_caps(raw, caps)
    text = I.text_features(I.LEGACY_LEVEL_KEYWORDS)
    feats = (["ilvl", "socket_count"] + REQUIREMENT_FEATURES + PROPERTY_KEPT
             + SUMMARY_FEATURES + text
             + (DPS_FEATURES if compute_dps else LEGACY_RAW_CHANNELS) + ["open_slots_est"])
    out = f.select("id", "category", "rarity",
                   *[finite_or_zero(F.col("ilvl_f" if n == "ilvl" else n)).alias(n) for n in feats])
    return out, feats
