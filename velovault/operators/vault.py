"""Data Vault loading patterns: hubs, links and satellites.

Each operator returns the rows to add; only sinks write. ``target`` is the
existing table (``None`` for a first load). Incremental filters are
``left_anti`` joins on a hash key, which, unlike ``NOT IN``, never needs a
null-aware broadcast of the whole target and shuffles both sides by a
uniformly distributed MD5 key.

- ``hub``                 distinct business keys with their hash key
- ``link``                one row per source row with both keys
- ``satellite``           attribute versions whose change hash is new
                          anywhere in the target
- ``immutable_satellite`` the first version per key; never updated
- ``per_key_history``     a version whenever a key's change hash differs
                          from that key's previous row in a given order
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velovault.functions.hashing import hash_diff, hash_key, link_key


def _lit_ts(load_dts) -> Column:
    if isinstance(load_dts, Column):
        return load_dts
    return F.lit(load_dts).cast("timestamp")


def new_keys(batch: DataFrame, target: DataFrame | None, key: str) -> DataFrame:
    """Rows of ``batch`` whose ``key`` is not in ``target``."""
    if target is None:
        return batch
    return batch.join(target.select(key), key, "left_anti").select(*batch.columns)


def hub(
    src: DataFrame,
    business_key: str,
    hash_name: str,
    bk_name: str,
    record_source: str,
    load_dts,
    target: DataFrame | None = None,
    dedupe: bool = False,
    unique: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Distinct non-NULL business keys with their hash key, stored unnormalised.

    Keys that differ only in case or surrounding spaces share a hash key and
    give one row each; with ``dedupe`` one row per hash key keeps the smallest
    raw key (code-point order). ``unique`` says that ``src`` has each key once already.
    ``keep``, here and in the other trip models, names columns that follow from the key and stay.
    """
    keys = src.where(F.col(business_key).isNotNull()).select(F.col(business_key).alias(bk_name), *keep)
    keys = keys if unique else keys.distinct()
    keys = keys.withColumn(hash_name, hash_key(bk_name))
    if dedupe:
        keys = keys.groupBy(hash_name, *keep).agg(F.min(bk_name).alias(bk_name))
    rows = keys.select(
        hash_name, bk_name, _lit_ts(load_dts).alias("load_dts"), F.lit(record_source).alias("record_source"), *keep
    )
    return new_keys(rows, target, hash_name)


def link(
    src: DataFrame,
    key_a: str,
    key_b: str,
    hash_a: str,
    hash_b: str,
    link_name: str,
    record_source: str,
    load_dts,
    target: DataFrame | None = None,
    dedupe: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per source row with both keys; hubs are not consulted.

    With ``dedupe`` a link key appears once per batch.
    """
    rows = src.where(F.col(key_a).isNotNull() & F.col(key_b).isNotNull()).select(
        hash_key(key_a).alias(hash_a),
        hash_key(key_b).alias(hash_b),
        link_key(key_a, key_b).alias(link_name),
        _lit_ts(load_dts).alias("load_dts"),
        F.lit(record_source).alias("record_source"),
        *keep,
    )
    if dedupe:
        rows = rows.dropDuplicates([link_name])
    return new_keys(rows, target, link_name)


def satellite(
    src: DataFrame,
    business_key: str,
    hash_name: str,
    attributes: list[str],
    record_source: str,
    load_dts,
    target: DataFrame | None = None,
    hashed: list[str] | None = None,
    sep: str | None = None,
    dedupe: bool = False,
    drop_null_keys: bool = False,
    detect: str = "global",
    order: list | None = None,
) -> DataFrame:
    """Attribute versions to append to a satellite.

    ``detect="global"`` keeps rows whose ``hash_diff`` appears nowhere in
    ``target`` (under any key). ``detect="per_key"`` keeps a row when its
    hash differs from the same key's previous version: the newest stored
    version (by ``load_dts``) and then the batch in ``order``. ``hashed``
    lists the hashed columns in order (default: ``attributes``); ``sep``
    separates them. Repeats within a batch and NULL keys are kept unless
    ``dedupe`` or ``drop_null_keys`` is set.
    """
    hashed = hashed or attributes
    if drop_null_keys:
        src = src.where(F.col(business_key).isNotNull())
    extra = [c for c in (order or []) if isinstance(c, str) and c not in attributes]
    rows = src.select(
        hash_key(business_key).alias(hash_name),
        *[F.col(a) for a in attributes],
        _lit_ts(load_dts).alias("load_dts"),
        F.lit(record_source).alias("record_source"),
        hash_diff(src.schema, hashed, sep=sep).alias("hash_diff"),
        *[F.col(c) for c in extra],
    )
    if dedupe:
        rows = rows.dropDuplicates([hash_name, "hash_diff"])
    if detect == "global":
        return new_keys(rows, target, "hash_diff").drop(*extra)
    if detect != "per_key":
        raise ValueError(f"unknown change detection {detect!r}")
    order = order or ["load_dts"]
    batch = rows.withColumn("__seed", F.lit(False))
    if target is not None:
        newest = target.groupBy(hash_name).agg(F.max(F.struct("load_dts", "hash_diff")).alias("__n"))
        seeds = newest.select(
            hash_name, F.col("__n.hash_diff").alias("hash_diff"), F.lit(True).alias("__seed"),
        )
        for c in batch.columns:
            if c not in seeds.columns:
                seeds = seeds.withColumn(c, F.lit(None).cast(dict(batch.dtypes)[c]))
        batch = seeds.select(*batch.columns).unionByName(batch)
    ordered = [F.col("__seed").desc()] + [F.col(c) if isinstance(c, str) else c for c in order]
    kept = changed_rows(batch, hash_name, ordered, ["hash_diff"])
    return kept.where(~F.col("__seed")).drop("__seed", *extra)


def immutable_satellite(
    src: DataFrame,
    business_key: str,
    hash_name: str,
    attributes: list[str],
    record_source: str,
    load_dts,
    target: DataFrame | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per source row with a key; later runs add only unseen keys."""
    rows = src.where(F.col(business_key).isNotNull()).select(
        hash_key(business_key).alias(hash_name),
        *[F.col(a) for a in attributes],
        _lit_ts(load_dts).alias("load_dts"),
        F.lit(record_source).alias("record_source"),
        *keep,
    )
    return new_keys(rows, target, hash_name)


def changed_rows(df: DataFrame, key: str, order: list, compare: list[str]) -> DataFrame:
    """Rows whose ``compare`` columns differ (NULL-safe) from the key's previous row.

    A key's first row is always kept. The window holds one key's rows, which
    for snapshot histories is bounded by the number of polls; Spark's window
    buffer spills to disk if a key is large.
    """
    w = Window.partitionBy(key).orderBy(*order)
    prev = [F.lag(F.col(c)).over(w).alias(f"__prev_{c}") for c in compare]
    first = (F.row_number().over(w) == 1).alias("__first")
    with_prev = df.select("*", first, *prev)
    same = None
    for c in compare:
        eq = F.col(c).eqNullSafe(F.col(f"__prev_{c}"))
        same = eq if same is None else (same & eq)
    kept = with_prev.where(F.col("__first") | ~same)
    return kept.drop("__first", *[f"__prev_{c}" for c in compare])
