"""Repeatable random draws as column expressions, for synthetic data.

A draw is a hash of (seed, table, column, label, row key) mapped to a
uniform number in (0, 1). It depends only on those values, not on the
partition a row lands in or on task retries, so the same seed gives the
same rows at any partition count and a recomputed partition after a lost
executor produces exactly what the first attempt did.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 1 << 52


class Draws:
    """Draw factory for one table: ``Draws(seed, "orders").uniform("subtotal")``."""

    def __init__(self, seed: int, table: str, key: Column | str = "id"):
        self.seed = int(seed)
        self.table = table
        self.key = F.col(key) if isinstance(key, str) else key

    def uniform(self, column: str, label: str = "", key: Column | None = None) -> Column:
        """Uniform double in (0, 1), never exactly 0 or 1."""
        k = self.key if key is None else key
        h = F.xxhash64(F.lit(self.seed), F.lit(self.table), F.lit(f"{column}/{label}"), k)
        return (h.bitwiseAND(F.lit(_MANTISSA - 1)).cast("double") + F.lit(0.5)) / F.lit(float(_MANTISSA))

    def index(self, column: str, n: int, label: str = "", key: Column | None = None) -> Column:
        """Uniform integer in ``[0, n)``."""
        return F.least(F.floor(self.uniform(column, label, key) * n), F.lit(n - 1)).cast("long")

    def choice(self, column: str, values: Sequence[str], label: str = "", key: Column | None = None) -> Column:
        """Uniform pick from ``values``."""
        arr = F.array(*[F.lit(v) for v in values])
        return F.element_at(arr, (self.index(column, len(values), label, key) + 1).cast("int"))

    def weighted_choice(self, column: str, values: Sequence[str], weights: Sequence[float],
                        label: str = "", key: Column | None = None) -> Column:
        """Pick from ``values`` with probability proportional to ``weights``."""
        u = self.uniform(column, label, key)
        total = float(sum(weights))
        expr = None
        acc = 0.0
        for v, w in zip(values[:-1], weights[:-1]):
            acc += w
            cond = u < F.lit(acc / total)
            expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
        last = F.lit(values[-1])
        return last if expr is None else expr.otherwise(last)

    def standard_normal(self, column: str, key: Column | None = None) -> Column:
        """Box-Muller standard normal from two independent uniforms."""
        u1 = self.uniform(column, "normal-radius", key)
        u2 = self.uniform(column, "normal-angle", key)
        return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)

    def normal_range(self, column: str, lo: float, hi: float, step: float = 1.0,
                     key: Column | None = None) -> Column:
        """Bounded normal value on a grid of ``step`` from ``lo`` to ``hi``.

        Mean at mid-range, standard deviation one sixth of the range, then
        clamped to the bounds and snapped to the grid (as a double).
        """
        mid = (lo + hi) / 2.0
        sd = (hi - lo) / 6.0
        x = F.lit(mid) + F.lit(sd) * self.standard_normal(column, key)
        points = F.round((x - F.lit(lo)) / F.lit(step))
        points = F.least(F.greatest(points, F.lit(0.0)), F.lit(round((hi - lo) / step)))
        return F.lit(lo) + points * F.lit(step)

    def uniform_grid(self, column: str, lo: float, hi: float, step: float, label: str = "",
                     key: Column | None = None) -> Column:
        """Uniform value on the grid ``lo, lo+step, ..., hi`` (as a double)."""
        n = int(round((hi - lo) / step)) + 1
        return F.lit(lo) + self.index(column, n, label, key).cast("double") * F.lit(step)

    def timestamp(self, column: str, begin: str, end: str, step_seconds: int,
                  label: str = "", key: Column | None = None) -> Column:
        """Uniform UTC timestamp on a grid of ``step_seconds`` from ``begin`` to ``end``."""
        b = _epoch(begin)
        e = _epoch(end)
        n = (e - b) // step_seconds + 1
        secs = F.lit(b) + self.index(column, n, label, key) * F.lit(step_seconds)
        return F.timestamp_seconds(secs)

    def timestamp_after(self, column: str, begin: Column, end: str, step_seconds: int,
                        label: str = "", key: Column | None = None) -> Column:
        """Uniform UTC timestamp on a grid of ``step_seconds`` from each row's ``begin`` to ``end``, both included."""
        start = F.unix_seconds(begin)
        steps = F.floor((F.lit(_epoch(end)) - start) / step_seconds) + 1
        step = F.least(F.floor(self.uniform(column, label, key) * steps), steps - 1)
        return F.timestamp_seconds(start + step * step_seconds)

    def null_mask(self, column: str, fraction: float, value: Column, key: Column | None = None) -> Column:
        """``value``, or NULL for about ``fraction`` of rows (its own draw)."""
        return F.when(self.uniform(column, "null-mask", key) >= F.lit(fraction), value)

    def template_text(self, column: str, templates: Sequence[str], words: Sequence[str],
                      key: Column | None = None) -> Column:
        """Text from one of ``templates`` chosen uniformly.

        In a template ``\\w`` stands for one word drawn from ``words``; other
        characters are copied. Every placeholder has its own draw.
        """
        options = []
        for t_i, template in enumerate(templates):
            parts: list[Column] = []
            slot = 0
            i = 0
            while i < len(template):
                if template.startswith("\\w", i):
                    parts.append(self.choice(column, words, f"t{t_i}-w{slot}", key))
                    slot += 1
                    i += 2
                else:
                    parts.append(F.lit(template[i]))
                    i += 1
            options.append(F.concat(*parts))
        pick = self.index(column, len(options), "template", key)
        expr = None
        for i, opt in enumerate(options[:-1]):
            expr = F.when(pick == i, opt) if expr is None else expr.when(pick == i, opt)
        return options[-1] if expr is None else expr.otherwise(options[-1])


def _epoch(ts: str) -> int:
    t = _dt.datetime.fromisoformat(ts)
    if t.tzinfo is None:
        t = t.replace(tzinfo=_dt.timezone.utc)
    return int(t.timestamp())
