"""Fit-then-apply table cleaning: drop sparse numbers, impute, replace placeholders, one-hot encode.

A table's output columns depend on its data (sparse columns vanish, observed
categories become columns), while a Spark plan needs its schema up front.  So
cleaning is split in two:

* ``fit_cleaner`` runs two aggregate jobs (per-column counts and means, then
  value frequencies of the string columns) and returns a small ``CleanSpec``;
* ``apply_cleaner`` turns the spec into a single ``select`` of built-in
  expressions, which whole-stage codegen compiles into one pass.

``fit_rules`` learns the same without the lists of observed values; with it,
``tabforge.operators.encode`` gives the indicators as rows instead of columns.

Rules, for a column whose missing share (null or NaN) is ``r`` and a threshold ``t``:

=========  ==============  =====================================================
column     condition       action
=========  ==============  =====================================================
numeric    r == 0          keep, as double
numeric    0 < r < t       missing becomes the column mean
numeric    r >= t          dropped
string     r < t           nulls become the mode
string     any r           placeholders become the mode under the policy
string     any r           one 0/1 indicator ``<col>_<value>`` per remaining value
=========  ==============  =====================================================

The mode is the most frequent raw non-null value, placeholders included, ties
to the smallest value by code point.  The placeholder policy is ``always``,
``if_no_nulls`` (only in string columns without nulls) or ``never``.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import nan_to_null, qcol, split_kinds
from tabforge.operators.profile import (
    SENTINELS,
    collect_level_counts,
    collect_modes,
    column_stats,
    mode_of,
)

POLICIES = ("always", "if_no_nulls", "never")


@dataclass(frozen=True)
class NumericRule:
    column: str
    rule: str  # keep | mean | drop
    ratio: float
    mean: float | None
    missing: int


@dataclass(frozen=True)
class StringRule:
    column: str
    ratio: float
    missing: int
    mode: str | None
    fill_nulls: bool
    replace: bool
    levels: tuple[str, ...]
    replaced_cells: int


@dataclass(frozen=True)
class Feature:
    """One output column: the reported name and the physical column that holds it."""

    name: str
    column: str
    source: str
    rule: str  # keep | mean | indicator
    fill: float | None = None
    level: str | None = None


@dataclass
class CleanSpec:
    threshold: float
    policy: str
    sentinels: tuple[str, ...]
    kept: tuple[str, ...]
    rows: int
    numerics: list[NumericRule] = field(default_factory=list)
    strings: list[StringRule] = field(default_factory=list)
    features: list[Feature] = field(default_factory=list)

    @property
    def dropped(self) -> list[str]:
        return [n.column for n in self.numerics if n.rule == "drop"]

    @property
    def never_missing(self) -> list[Feature]:
        """Features that have a value in every cleaned row, whatever the raw row lacks."""
        unfilled = {n.column for n in self.numerics if n.mean is None}
        return [f for f in self.features if f.rule == "indicator" or f.source not in unfilled]

    @property
    def feature_pairs(self) -> list[tuple[str, str]]:
        return [(f.name, f.column) for f in self.features]


class UniqueNames:
    """Hands out physical column names that are unique case-insensitively."""

    def __init__(self, taken):
        self.exact: set[str] = set()
        self.lower: set[str] = {t.lower() for t in taken}

    def claim(self, name: str) -> str:
        if name in self.exact:
            raise ValueError(f"two output features would both be named {name!r}")
        self.exact.add(name)
        physical, n = name, 1
        while physical.lower() in self.lower:
            n += 1
            physical = f"{name}~{n}"
        self.lower.add(physical.lower())
        return physical


def fit_rules(
    df: DataFrame,
    *,
    threshold: float,
    policy: str,
    exclude: tuple[str, ...] = (),
    sentinels: tuple[str, ...] = SENTINELS,
    impute: bool = True,
    profile: Callable[[list[str]], dict[str, tuple[str | None, dict[str, int]]]] | None = None,
) -> CleanSpec:
    """Learn the cleaning of ``df`` without listing the values of its string columns.

    ``exclude`` names columns (keys, label, bookkeeping) that are neither profiled nor
    cleaned; they are kept as they are.  With ``impute=False`` no column is dropped,
    filled or replaced.  ``profile`` finds the mode and the placeholder counts of string
    columns; the default takes them from Spark aggregates.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}, not {policy!r}")
    strings, numerics = split_kinds(df, exclude)
    if not impute:
        numerics = []
    profile = profile or (lambda columns: collect_modes(df, columns, sentinels))
    with ThreadPoolExecutor(max_workers=2) as pool:
        stats_job = pool.submit(column_stats, df, strings, numerics, sentinels)
        modes_job = pool.submit(profile, strings)
        stats, modes = stats_job.result(), modes_job.result()
    spec = CleanSpec(threshold=threshold, policy=policy, sentinels=tuple(sentinels),
                     kept=tuple(c for c in df.columns if c.lower() in {e.lower() for e in exclude}),
                     rows=stats.rows)
    names = UniqueNames(spec.kept)

    for c in numerics:
        r = stats.ratio(c)
        rule = "keep" if r == 0 else ("mean" if r < threshold else "drop")
        spec.numerics.append(NumericRule(c, rule, r, stats.means[c], stats.missing[c]))
        if rule != "drop":
            spec.features.append(Feature(c, names.claim(c), c, rule,
                                         stats.means[c] if rule == "mean" else None))

    for c in strings:
        r = stats.ratio(c)
        mode, placeholders = modes[c]
        fill_nulls = impute and r < threshold and mode is not None
        replace_them = impute and mode is not None and (
            policy == "always" or (policy == "if_no_nulls" and stats.missing[c] == 0))
        replaced_cells = sum(n for s, n in placeholders.items() if s != mode) if replace_them else 0
        spec.strings.append(StringRule(c, r, stats.missing[c], mode, fill_nulls, replace_them, (), replaced_cells))
    return spec


def fit_cleaner(
    df: DataFrame,
    *,
    threshold: float,
    policy: str,
    exclude: tuple[str, ...] = (),
    sentinels: tuple[str, ...] = SENTINELS,
    max_levels: int = 10_000,
    impute: bool = True,
) -> CleanSpec:
    """``fit_rules`` and the values of every string column, each of which becomes a column.

    A table cannot have any number of columns, so a string column with more than
    ``max_levels`` values is an error.  ``tabforge.operators.encode`` has no such limit.
    """
    counts: dict[str, dict[str, int]] = {}

    def profile(strings: list[str]) -> dict[str, tuple[str | None, dict[str, int]]]:
        counts.update(collect_level_counts(df, strings, max_levels))
        return {c: (mode_of(n), {s: n[s] for s in sentinels if s in n}) for c, n in counts.items()}

    spec = fit_rules(df, threshold=threshold, policy=policy, exclude=exclude, sentinels=sentinels, impute=impute, profile=profile)
    names = UniqueNames(spec.kept)
    for f in spec.features:
        names.claim(f.name)
    for i, s in enumerate(spec.strings):
        levels = set(counts[s.column])
        if s.replace:
            levels -= {v for v in sentinels if v != s.mode}
        if s.fill_nulls and s.missing > 0:
            levels.add(s.mode)
        spec.strings[i] = replace(s, levels=tuple(sorted(levels)))
        for v in spec.strings[i].levels:
            name = f"{s.column}_{v}"
            spec.features.append(Feature(name, names.claim(name), s.column, "indicator", None, v))
    return spec


def cleaned_string(rule: StringRule, sentinels: tuple[str, ...], raw: Callable[[str], Column] = qcol) -> Column:
    x = raw(rule.column)
    if rule.fill_nulls:
        x = F.coalesce(x, F.lit(rule.mode))
    if rule.replace:
        x = F.when(x.isin(*sentinels), F.lit(rule.mode)).otherwise(x)
    return x


def cleaned_numbers(spec: CleanSpec, raw: Callable[[str], Column] = qcol) -> dict[str, Column]:
    """The numeric features as double, by physical name, with the fitted mean wherever they are missing."""
    out: dict[str, Column] = {}
    physical = {f.source: f.column for f in spec.features if f.rule != "indicator"}
    for n in spec.numerics:
        if n.rule == "drop":
            continue
        x = nan_to_null(raw(n.column).cast("double"))
        if n.mean is not None:
            x = F.coalesce(x, F.lit(float(n.mean)))
        out[physical[n.column]] = x
    return out


def cleaned_features(spec: CleanSpec, raw: Callable[[str], Column] = qcol, strings: dict[str, Column] | None = None) -> dict[str, Column]:
    """All features by physical name: numbers, then indicators.

    ``raw`` gives the raw column of a name, and ``strings`` the string columns if they are cleaned already.
    """
    out = cleaned_numbers(spec, raw)
    strings = strings or {s.column: cleaned_string(s, spec.sentinels, raw) for s in spec.strings}
    return out | {f.column: strings[f.source].eqNullSafe(F.lit(f.level)).cast("int") for f in spec.features if f.rule == "indicator"}


def plain_columns(spec: CleanSpec, keep: tuple[str, ...] | None = None) -> list[Column]:
    """Kept columns, then numeric features as double, with the fitted mean wherever they are missing."""
    return [*map(qcol, spec.kept if keep is None else keep), *[x.alias(c) for c, x in cleaned_numbers(spec).items()]]


def apply_cleaner(df: DataFrame, spec: CleanSpec, keep: tuple[str, ...] | None = None) -> DataFrame:
    """One projection: kept columns, then numeric features as double, then indicators.

    Numeric features take the fitted mean wherever they are missing, so a spec fitted on
    one table can be applied to another with the same columns.
    """
    return df.select(*map(qcol, spec.kept if keep is None else keep), *[x.alias(c) for c, x in cleaned_features(spec).items()])
