"""Temperature band layouts."""

from __future__ import annotations

from dataclasses import dataclass, field


def _fmt(value: float) -> str:
    text = f"{value:g}".replace("-", "m").replace(".", "p")
    return text


@dataclass(frozen=True)
class Bands:
    """Right-closed temperature bands in degrees Fahrenheit.

    With edges ``e1 < e2 < ... < en`` there are ``n + 1`` bands: band 0 holds
    ``t <= e1``, band ``i`` holds ``e_i < t <= e_(i+1)`` and band ``n`` holds
    ``t > en`` as well as NaN.  ``labels`` name the report columns, coldest
    first.
    """

    edges: tuple[float, ...]
    labels: tuple[str, ...] = field(default=())

    def __post_init__(self):
        edges = tuple(float(e) for e in self.edges)
        if not edges:
            raise ValueError("at least one band edge is needed")
        if any(b <= a for a, b in zip(edges, edges[1:])):
            raise ValueError(f"band edges must be strictly increasing: {edges}")
        object.__setattr__(self, "edges", edges)
        labels = tuple(self.labels) or self._default_labels(edges)
        if len(labels) != len(edges) + 1:
            raise ValueError("need one label per band (len(edges) + 1)")
        if len(set(labels)) != len(labels) or {"location", "dept"} & set(labels):
            raise ValueError("band labels must be unique and not clash with key columns")
        object.__setattr__(self, "labels", labels)

    @staticmethod
    def _default_labels(edges: tuple[float, ...]) -> tuple[str, ...]:
        labels = [f"f_le_{_fmt(edges[0])}"]
        labels += [f"f_{_fmt(lo)}_{_fmt(hi)}" for lo, hi in zip(edges, edges[1:])]
        labels.append(f"f_gt_{_fmt(edges[-1])}")
        return tuple(labels)

    @property
    def count(self) -> int:
        return len(self.edges) + 1

    def bounds(self, index: int) -> tuple[float | None, float | None]:
        """(lo_f, hi_f) of a band; None where the band is open."""
        lo = self.edges[index - 1] if index > 0 else None
        hi = self.edges[index] if index < len(self.edges) else None
        return lo, hi


# The report's layout: 10 degree F bands from 0 to 100, with the column names
# f_le_0, f_0_10, ..., f_90_100, f_gt_100, coldest first.
DEFAULT_BANDS = Bands(edges=(0, 10, 20, 30, 40, 50, 60, 70, 80, 90, 100))
