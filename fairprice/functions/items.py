"""Column expressions that parse the nested item blocks of a listing.

Everything here works inside one row with higher-order array functions and
variant functions, so feature extraction needs no shuffle and no Python.  A value
that is used more than once becomes a field of one ``transform`` and is read by
the next, since array functions evaluate each use anew.

* Attribute lists (properties, requirements) become arrays of
  ``struct<pos, label, value_text, value_num>``.
* The loose modifier JSON becomes an array of
  ``struct<kind, pos, name, tier_num, level, n_mags, mags>`` where ``mags`` is
  ``array<struct<stat_id, value>>``.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from fairprice.functions.text import (
    first_percent, integer_or_null, modifier_number, normalize_label,
    property_number, range_midpoint, tier_number,
)

# Requirement labels: (feature, rule) in matching order.
REQUIREMENT_RULES = [
    ("req_level", lambda s: s.contains("level")),
    ("req_str", lambda s: s.endswith("strength") | s.endswith("str")),
    ("req_dex", lambda s: s.endswith("dexterity") | s.endswith("dex")),
    ("req_int", lambda s: s.endswith("intelligence") | s.endswith("int")),
]

# Property labels: (feature, rule) in matching order.
PROPERTY_RULES = [
    ("phys_avg", lambda s: s.contains("physical damage")),
    ("chaos_avg", lambda s: s.contains("chaos damage")),
    ("cold_avg", lambda s: s.contains("cold damage")),
    ("fire_avg", lambda s: s.contains("fire damage")),
    ("lightning_avg", lambda s: s.contains("lightning damage")),
    ("aps", lambda s: s.contains("attacks per second") | s.contains("casts per second")),
    ("crit_chance", lambda s: s.contains("critical") & s.contains("chance")),
    ("quality", lambda s: s.contains("quality")),
    ("armor", lambda s: s.contains("armor") | s.contains("armour")),
    ("evasion", lambda s: s.contains("evasion")),
    ("energy_shield", lambda s: s.contains("energy shield")),
]

# Elements of "Adds X to Y <element> Damage", in matching order.
ADD_ELEMENTS = ["fire", "cold", "lightning", "chaos"]
# Keywords of "+N to Level of ... <keyword> ..." modifiers, in matching order.
LEVEL_KEYWORDS = ["lightning", "fire", "cold", "chaos", "spell"]
# The older feature profile also knows bow gems, in this order.
LEGACY_LEVEL_KEYWORDS = ["lightning", "fire", "cold", "chaos", "bow", "spell"]


def text_features(level_keywords: list[str] = LEVEL_KEYWORDS) -> list[str]:
    return ([f"mod_add_{e}_avg" for e in ADD_ELEMENTS]
            + ["mod_inc_attack_speed_pct", "mod_inc_crit_chance_pct", "mod_inc_phys_pct",
               "mod_accuracy"]
            + [f"mod_plus_levels_{k}" for k in level_keywords])


TEXT_FEATURES = text_features()

# The older profile reads only attack rates, not cast rates.
LEGACY_PROPERTY_RULES = [
    (name, (lambda s: s.contains("attacks per second")) if name == "aps" else rule)
    for name, rule in PROPERTY_RULES
]


# --------------------------------------------------------------------------
# Attribute lists
# --------------------------------------------------------------------------

def attributes(arr: Column) -> Column:
    """Parse a properties or requirements array."""
    def one(p, i):
        text = F.try_element_at(F.try_element_at(p["values"], F.lit(1)), F.lit(1))
        return F.struct(i.alias("pos"), normalize_label(p["name"]).alias("label"),
                        text.alias("value_text"))
    return F.transform(F.transform(arr, one), lambda a: a.withField("value_num", property_number(a["value_text"])))


def requirements_block(item: Column) -> Column:
    """``requirements``, or ``weaponRequirements`` when it is null."""
    return F.when(item["requirements"].isNull(), item["weaponRequirements"]) \
        .otherwise(item["requirements"])


def _field_equals(field: str, value: str):
    """Single-argument predicate for ``filter``: ``x[field] = value``."""
    def pred(x):
        return x[field] == F.lit(value)
    return pred


def _field_in(field: str, values: Column):
    """Single-argument predicate for ``filter``: ``x[field]`` in ``values``."""
    def pred(x):
        return F.coalesce(F.array_contains(values, x[field]), F.lit(False))
    return pred


def _target(label: Column, rules) -> Column:
    expr = None
    for name, rule in rules:
        expr = F.when(rule(label), F.lit(name)) if expr is None else expr.when(rule(label), F.lit(name))
    return expr


def tag_attributes(parsed: Column, rules) -> Column:
    """``array<struct<t, v>>``: each element's first matching rule and its value,
    the last element first."""
    return F.reverse(F.transform(parsed, lambda a: F.struct(
        _target(a["label"], rules).alias("t"), a["value_num"].alias("v"))))


def pivot_attributes(tagged: Column, rules) -> dict[str, Column]:
    """One column per rule: value of the last element tagged with it, else 0."""
    at = lambda name: (F.array_position(tagged["t"], name) - 1).cast("int")
    return {name: F.coalesce(F.get(tagged["v"], at(name)), F.lit(0.0)) for name, _ in rules}


# --------------------------------------------------------------------------
# Modifiers
# --------------------------------------------------------------------------

def _unwrap_string(v: Column) -> Column:
    """A variant holding JSON text becomes the parsed text; others stay."""
    return F.when(F.schema_of_variant(v) == "STRING",
                  F.try_parse_json(F.try_variant_get(v, "$", "string"))).otherwise(v)


def modifier_objects(extended: Column) -> Column:
    """``array<variant>`` of the candidate objects of an ``extended`` text:
    the object itself, the object inside JSON text, or the elements of a
    list (each unwrapped once).  Invalid JSON gives an empty array."""
    outer = F.try_parse_json(extended)
    quoted = extended.rlike(r"^\s*\"")
    text = F.when(quoted, F.try_variant_get(outer, "$", "string")).otherwise(extended)
    value = F.try_parse_json(text)
    is_list = text.rlike(r"^\s*\[")
    elems = F.when(is_list, F.transform(F.try_variant_get(value, "$", "array<variant>"),
                                        _unwrap_string)) \
        .otherwise(F.array(value))
    return F.filter(F.coalesce(elems, F.array()), lambda e: e.isNotNull())


# Values stay text, and magnitudes keep their keys, which tells null bounds from absent ones.
_MODIFIERS = "array<struct<name: string, tier: string, level: string, magnitudes: array<map<string, string>>>>"


def _bound(mag: Column, key: str) -> Column:
    """A magnitude bound: 0 when absent, null when JSON null or not a number (a
    range gives its midpoint)."""
    text = mag[key]
    whole = F.regexp_extract(text, r"^\s*(-?\d+(?:\.\d+)?)\s*$", 1).try_cast("double")
    return F.when(text.isNotNull(), F.coalesce(whole, range_midpoint(text))) \
        .when(~F.coalesce(F.map_contains_key(mag, key), F.lit(False)), F.lit(0.0))


def _magnitudes(mags: Column) -> Column:
    """``array<struct<stat_id, value>>``: the middle of each magnitude's bounds,
    0 when one of them is null."""
    return F.transform(mags, lambda g: F.struct(
        F.regexp_replace(g["hash"], r"implicit\.|explicit\.", "").alias("stat_id"),
        F.coalesce((_bound(g, "min") + _bound(g, "max")) / 2.0, F.lit(0.0)).alias("value")))


def _loose_mods(objects: Column, kind: str) -> Column:
    # Elements that are no objects become null.
    lists = F.transform(objects, lambda o: F.coalesce(F.try_variant_get(o, f"$.mods.{kind}", _MODIFIERS), F.array()))
    return F.filter(F.flatten(lists), lambda m: m.isNotNull())


def _mods_of_kind(objects: Column, kind: str) -> Column:
    mods = _loose_mods(objects, kind)

    def with_magnitudes(m, i):
        mags = F.coalesce(_magnitudes(m["magnitudes"]), F.array())
        return F.struct(i.alias("pos"), mags.alias("mags"), *[m[key].alias(key) for key in ("name", "tier", "level")])

    return F.transform(F.transform(mods, with_magnitudes), lambda m: F.struct(
        F.lit(kind).alias("kind"), m["pos"].alias("pos"), m["name"].alias("name"),
        tier_number(m["tier"]).alias("tier_num"), integer_or_null(m["level"]).alias("level"),
        F.size(m["mags"]).alias("n_mags"), m["mags"].alias("mags")))


def modifiers(extended: Column) -> Column:
    """All implicit then all explicit modifiers of a listing."""
    return F.transform(F.array(modifier_objects(extended)), lambda objects: F.concat(
        _mods_of_kind(objects, "implicit"), _mods_of_kind(objects, "explicit")))[0]


def explicit_count(extended: Column) -> Column:
    """Number of explicit modifiers, without reading their values."""
    return F.size(_loose_mods(modifier_objects(extended), "explicit"))


# --------------------------------------------------------------------------
# Modifier classification
# --------------------------------------------------------------------------

def text_rule(n: Column, pct: Column, num: Column, level_keywords: list[str] = LEVEL_KEYWORDS) -> Column:
    """``struct<feature, value>`` of a display-text-only modifier, by the first
    matching rule on its normalised name ``n``; ``pct`` and ``num`` are the first
    percentage and the number in it.  Without a match the feature is null."""
    add_el = None
    for e in ADD_ELEMENTS:
        add_el = F.when(n.contains(e), F.lit(f"mod_add_{e}_avg")) if add_el is None \
            else add_el.when(n.contains(e), F.lit(f"mod_add_{e}_avg"))
    lvl_kw = None
    for k in level_keywords:
        lvl_kw = F.when(n.contains(k), F.lit(f"mod_plus_levels_{k}")) if lvl_kw is None \
            else lvl_kw.when(n.contains(k), F.lit(f"mod_plus_levels_{k}"))
    r1 = n.contains("adds") & n.contains("damage") & add_el.isNotNull()
    r2 = n.contains("attack speed") & pct.isNotNull()
    r3 = (n.contains("critical chance") | n.contains("critical strike chance")) & pct.isNotNull()
    r4 = (n.contains("physical") & n.contains("damage") & n.contains("% increased")
          & pct.isNotNull())
    r5 = n.contains("accuracy")
    r6 = n.contains("to level") & lvl_kw.isNotNull()
    found = lambda feature, value: F.struct(feature.alias("feature"), value.alias("value"))
    return (F.when(r1, found(add_el, num)).when(r2, found(F.lit("mod_inc_attack_speed_pct"), pct / 100.0))
            .when(r3, found(F.lit("mod_inc_crit_chance_pct"), pct / 100.0))
            .when(r4, found(F.lit("mod_inc_phys_pct"), pct / 100.0))
            .when(r5, found(F.lit("mod_accuracy"), num)).when(r6, found(lvl_kw, num))
            .otherwise(found(F.lit(None).cast("string"), num)))


def classify_modifiers(mods: Column, known_ids: list[str]) -> Column:
    """Add to each magnitude whether its stat is ``known`` and the ``level`` of its
    modifier, and to each modifier ``level_or_1``: its level, 1 when null or 0."""
    def classified(m):
        level = F.when(m["level"].isNull() | (m["level"] == 0), F.lit(1)).otherwise(m["level"])
        mags = F.transform(m["mags"], lambda g: F.struct(
            g["stat_id"].alias("stat_id"), g["value"].alias("value"),
            F.coalesce(g["stat_id"].isin(*known_ids), F.lit(False)).alias("known"), level.cast("double").alias("level")))
        return F.struct(*[m[f].alias(f) for f in ("kind", "name", "tier_num", "level")],
                        level.alias("level_or_1"), mags.alias("mags"))
    return F.transform(mods, classified)


def text_modifiers(cmods: Column, level_keywords: list[str] = LEVEL_KEYWORDS) -> Column:
    """``array<struct<text, level>>`` of the named modifiers without a known stat or
    non-zero value, with the display-text rule (see :func:`text_rule`) that applies."""
    plain = F.filter(cmods, lambda m: ~F.exists(m["mags"], lambda g: g["known"] | (g["value"] != 0)))
    named = F.filter(F.transform(plain, lambda m: F.struct(
        normalize_label(m["name"]).alias("name"), m["level_or_1"].cast("double").alias("level"))), lambda m: m["name"] != "")
    numbers = F.transform(named, lambda m: F.struct(
        m["name"].alias("name"), m["level"].alias("level"),
        first_percent(m["name"]).alias("pct"), modifier_number(m["name"]).alias("num")))
    return F.transform(numbers, lambda m: F.struct(
        text_rule(m["name"], m["pct"], m["num"], level_keywords).alias("text"), m["level"].alias("level")))


def text_values(texts: Column) -> Column:
    """``array<struct<feature, value>>`` of the text modifiers that match a rule."""
    return F.filter(texts["text"], lambda t: t["feature"].isNotNull())


def text_feature_sums(texts: Column, names: list[str] = TEXT_FEATURES) -> dict[str, Column]:
    out = {}
    for name in names:
        hits = F.filter(texts, _field_equals("feature", name))
        # Most listings lack most features, and looking for a name is quick.
        out[name] = F.when(F.array_contains(texts["feature"], name),
                           F.aggregate(hits, F.lit(0.0), lambda acc, t: acc + t["value"])).otherwise(F.lit(0.0))
    return out


def other_pool(cmods: Column, texts: Column) -> Column:
    """``array<struct<value, level>>``: unknown non-zero magnitudes, and
    text modifiers matching no rule whose first number is non-zero."""
    from_mags = F.filter(F.flatten(cmods["mags"]), lambda g: ~g["known"] & (g["value"] != 0))
    from_text = F.filter(texts, lambda m: m["text"]["feature"].isNull() & (m["text"]["value"] != 0))
    return F.concat(F.transform(from_mags, lambda g: F.struct(g["value"].alias("value"), g["level"].alias("level"))),
                    F.transform(from_text, lambda m: F.struct(m["text"]["value"].alias("value"), m["level"].alias("level"))))


def known_magnitudes(cmods: Column) -> Column:
    """The magnitudes of known stats of all modifiers."""
    return F.filter(F.flatten(cmods["mags"]), lambda g: g["known"])


def stat_sums(mags: Column, stat_features: dict[str, list[str]]) -> dict[str, tuple[Column, Column]]:
    """Per dictionary feature, from known magnitudes: (sum of values, any present)."""
    out = {}
    for feature, ids in stat_features.items():
        present = reduce(or_, [F.coalesce(F.array_contains(mags["stat_id"], s), F.lit(False)) for s in ids])
        hits = F.filter(mags, _field_in("stat_id", F.array(*map(F.lit, ids))))
        out[feature] = (F.when(present, F.aggregate(hits, F.lit(0.0), lambda acc, g: acc + g["value"])).otherwise(F.lit(0.0)),
                        present)
    return out
