"""Household poverty features rolled up from the person roster.

The six model features of a household are

* ``max_education``  highest education code among members aged 10 or more,
* ``crowding``       persons per bedroom (``Nper / P5010``),
* ``contributor_share`` pension contributors among working-age members,
* ``n_children``     members aged 13 or less,
* ``lone_female_head`` a woman head with no spouse listed up to her row,
* ``tenure``         dwelling tenure code (``P5090``),

plus ``children_x_lone_head``, the product of the two flags' inputs.

Plan shape (the same at any scale):

1. Exact re-sent roster rows are removed with one shuffle hashed on whole rows,
   which spreads even the largest household over all tasks.
2. All per-household roll-ups are conditional aggregates of ONE ``groupBy(id)``.
   Partial aggregation combines rows map-side, so a household holding a third
   of the roster costs one small partial row per task, not one hot task.
3. The head rows (``P6050 = 1``) read the household aggregates through one join
   on ``id``; the households join the result once more on ``id``.

The running roster reading of the lone-head flag ("no spouse listed up to the
head's row") needs, per head, only three facts about the members ordered
before it: is there a spouse, is there a member with unknown relationship, and
does the sum of positions exceed 1. The first two follow from the smallest
position of a spouse and of an unknown-relationship member, which are plain
aggregates. Roster positions count from 1 and are unique within a household
once re-sent copies are removed, so the position sum up to a head exceeds 1
exactly when the head is not in position 1. No sorted window over a whole
household is needed; :func:`hogarlens.operators.windows.running_sum` computes
the literal running sums for checking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hogarlens.functions.expressions import cap_upper, safe_ratio

FEATURES = ["max_education", "crowding", "contributor_share", "n_children",
            "lone_female_head", "tenure"]
CATEGORICAL = ["max_education", "tenure"]
NUMERIC = ["crowding", "contributor_share", "n_children", "lone_female_head"]

FEATURE_TYPES = {
    "max_education": "int",
    "crowding": "double",
    "contributor_share": "double",
    "n_children": "bigint",
    "lone_female_head": "int",
    "tenure": "int",
    "children_x_lone_head": "bigint",
}

ROSTER_COLUMNS = ["id", "Orden", "P6020", "P6040", "P6050", "P6210", "P6920", "Pet", "Oc"]
HOUSEHOLD_COLUMNS = ["id", "Nper", "P5010", "P5090"]

EDUCATION_MIN_AGE = 10
CHILD_MAX_AGE = 13


def dedup_roster(persons: DataFrame) -> DataFrame:
    """Drop exact re-sent roster rows (``SELECT DISTINCT`` over the given columns).

    The shuffle hashes whole rows, never ``id`` alone, so a very large
    household is spread over all tasks. Because every column is a grouping
    key, later projections cannot prune below it: every branch of a plan that
    reads the de-duplicated roster shares one exchange.
    """
    return persons.distinct()


def rollup_aggregates(member: Column | None = None) -> list[Column]:
    """The per-household roll-up as aggregate columns.

    ``member`` marks roster rows when the grouped rows also carry other
    records (the streamed union of households and roster rows); every
    aggregate is mergeable, so the same list serves batch and streaming state.
    """
    is_member = F.lit(True) if member is None else member
    age = F.col("P6040")
    working = is_member & (F.col("Pet") == 1)
    return [
        F.count_if(is_member).alias("n_members"),
        F.count_if(is_member & (age >= EDUCATION_MIN_AGE)).alias("n_education_members"),
        F.max(F.when(is_member & (age >= EDUCATION_MIN_AGE), F.col("P6210"))).cast("int").alias("max_education"),
        F.count_if(working).alias("working_age"),
        F.count_if(working & (F.col("Oc") == 1)).alias("employed"),
        F.count_if(working & F.col("P6920").isin(1, 3)).alias("contributors"),
        F.count_if(is_member & (age <= CHILD_MAX_AGE)).alias("n_children"),
        F.min(F.when(is_member & (F.col("P6050") == 2), F.col("Orden"))).alias("first_spouse"),
        F.min(F.when(is_member & F.col("P6050").isNull(), F.col("Orden"))).alias("first_unknown_relation"),
        F.count_if(is_member & (F.col("P6050") == 2)).alias("n_spouses"),
    ]


def roster_rollup(persons: DataFrame) -> DataFrame:
    """One row per household id of a de-duplicated roster with every roll-up.

    Columns: ``id, n_members, n_education_members, max_education, working_age,
    employed, contributors, n_children, first_spouse, first_unknown_relation, n_spouses``.
    """
    return persons.groupBy("id").agg(*rollup_aggregates())


def running_lone_flag(woman, orden, first_spouse, first_unknown):
    """Three-valued lone-female-head flag of a head row, reading the roster in order.

    1 when the head is a woman, no spouse is listed at or before her position
    and the position sum up to her row exceeds 1; 0 when any part is false;
    null when none is false but a member at or before her row has an unknown
    relationship.
    """
    spouse_seen = first_spouse.isNotNull() & (first_spouse <= orden)
    unknown = first_unknown.isNotNull() & (first_unknown <= orden)
    no_spouse = F.when(unknown, F.lit(None).cast("boolean")).otherwise(~spouse_seen)
    return (woman & no_spouse & (orden > 1)).cast("int")


def household_lone_flag(woman, n_spouses, n_members):
    """Lone-female-head flag ignoring roster order: woman head, no spouse, 2+ members."""
    return (woman & (n_spouses == 0) & (n_members > 1)).cast("int")


def _flag_expr(mode: str):
    """Flag of a row carrying the head's ``Orden, P6020`` and the household roll-up."""
    woman = F.col("P6020") == 2
    if mode == "running":
        return running_lone_flag(woman, F.col("Orden"), F.col("first_spouse"),
                                 F.col("first_unknown_relation"))
    if mode == "household":
        return household_lone_flag(woman, F.col("n_spouses"), F.col("n_members"))
    raise ValueError(f"unknown mode {mode!r}; use 'running' or 'household'")


def head_rows(persons: DataFrame) -> DataFrame:
    """Head rows (relationship code 1) of a de-duplicated roster."""
    return persons.where(F.col("P6050") == 1).select("id", "Orden", "P6020")


def head_flags(persons: DataFrame, rollup: DataFrame, mode: str = "running") -> DataFrame:
    """(id, Orden, lone_female_head) for every head row of a de-duplicated roster."""
    joined = head_rows(persons).join(rollup, "id")
    return joined.select("id", "Orden", _flag_expr(mode).alias("lone_female_head"))


def max_education(persons: DataFrame) -> DataFrame:
    """(id, max_education) for households with a member aged 10 or more."""
    p = dedup_roster(persons.select(*ROSTER_COLUMNS))
    return (p.where(F.col("P6040") >= EDUCATION_MIN_AGE)
            .groupBy("id").agg(F.max("P6210").cast("int").alias("max_education")))


def child_count(persons: DataFrame) -> DataFrame:
    """(id, n_children) for households with a member aged 13 or less."""
    p = dedup_roster(persons.select(*ROSTER_COLUMNS))
    return (p.where(F.col("P6040") <= CHILD_MAX_AGE)
            .groupBy("id").agg(F.count(F.lit(1)).alias("n_children")))


def labour_shares(persons: DataFrame) -> DataFrame:
    """Working-age, employed and contributor counts and shares per household."""
    p = dedup_roster(persons.select(*ROSTER_COLUMNS)).where(F.col("Pet") == 1)
    agg = p.groupBy("id").agg(
        F.count(F.lit(1)).alias("working_age"),
        F.count_if(F.col("Oc") == 1).alias("employed"),
        F.count_if(F.col("P6920").isin(1, 3)).alias("contributors"),
    )
    return agg.select(
        "id", "working_age", "employed", "contributors",
        safe_ratio("employed", "working_age").alias("employed_share"),
        cap_upper(safe_ratio("contributors", "working_age")).alias("contributor_share"),
    )


def lone_female_head(persons: DataFrame, mode: str = "running") -> DataFrame:
    """(id, Orden, lone_female_head) per head row; see :func:`head_flags`."""
    p = dedup_roster(persons.select(*ROSTER_COLUMNS))
    return head_flags(p, roster_rollup(p), mode)


def household_features(households: DataFrame, persons: DataFrame, *, label: str | None = "Pobre",
                       keep_id: bool = True, mode: str = "running",
                       extra_household_columns: tuple[str, ...] = ()) -> DataFrame:
    """The model table: one row per household (per head row where several).

    ``households`` needs ``id, Nper, P5010, P5090`` (and ``label`` if given);
    ``persons`` the roster columns. Roster rows of absent households are
    ignored; households without roster rows keep their row with zero children,
    zero contributor share and unknown head flag.
    """
    hh_cols = list(HOUSEHOLD_COLUMNS) + ([label] if label else []) + list(extra_household_columns)
    hh = households.select(*hh_cols)
    p = dedup_roster(persons.select(*ROSTER_COLUMNS))
    # One row per (household, head); households without a head keep one row
    # whose head columns are null, which makes the flag null.
    per_household = roster_rollup(p).join(head_rows(p), "id", "left")
    joined = hh.join(per_household, "id", "left")
    return joined.select(*feature_columns(label=label, keep_id=keep_id, mode=mode,
                                          extra_household_columns=extra_household_columns))


def feature_columns(*, label: str | None = "Pobre", keep_id: bool = True, mode: str = "running",
                    extra_household_columns: tuple[str, ...] = ()) -> list[Column]:
    """Output columns of the model table, computed from one row that carries the
    household columns, the household roll-up and the head's ``Orden, P6020``."""
    flag = F.when(F.col("Orden").isNotNull(), _flag_expr(mode))
    n_children = F.coalesce(F.col("n_children"), F.lit(0)).cast("bigint")
    share = F.coalesce(cap_upper(safe_ratio("contributors", "working_age")), F.lit(0.0))
    out = [F.col("id")] if keep_id else []
    if label:
        out.append(F.col(label).cast("int").alias(label))
    out += [
        F.col("max_education").cast("int").alias("max_education"),
        safe_ratio("Nper", "P5010").alias("crowding"),
        share.alias("contributor_share"),
        n_children.alias("n_children"),
        flag.cast("int").alias("lone_female_head"),
        F.col("P5090").cast("int").alias("tenure"),
        (n_children * flag).cast("bigint").alias("children_x_lone_head"),
    ]
    out += [F.col(c) for c in extra_household_columns]
    return out


def pooled_features(train_households: DataFrame, train_persons: DataFrame,
                    test_households: DataFrame, test_persons: DataFrame) -> DataFrame:
    """The six features over both samples stacked, without key or label."""
    hh = (train_households.select(*HOUSEHOLD_COLUMNS)
          .unionByName(test_households.select(*HOUSEHOLD_COLUMNS)))
    persons = (train_persons.select(*ROSTER_COLUMNS)
               .unionByName(test_persons.select(*ROSTER_COLUMNS)))
    feats = household_features(hh, persons, label=None, keep_id=False)
    return feats.select(*FEATURES)
