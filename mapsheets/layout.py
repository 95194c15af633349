"""Page layouts: paper frame, overlap and scale, and the ground sizes they imply."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """A map frame of ``frame_width_mm`` by ``frame_height_mm`` on paper at 1:``scale``.

    Neighbouring sheets overlap by at least ``overlap_mm``. The ground step between
    sheets is the frame less the overlap; the ground footprint is the whole frame.
    """

    frame_width_mm: float = 227.0
    frame_height_mm: float = 173.125
    overlap_mm: float = 10.0
    scale: float = 25000.0

    def __post_init__(self):
        if not is_usable(self.frame_width_mm, self.frame_height_mm, self.overlap_mm, self.scale):
            raise ValueError(f"unusable layout: {self}")

    @property
    def step_w(self) -> float:
        return (self.frame_width_mm - self.overlap_mm) * self.scale / 1000

    @property
    def step_h(self) -> float:
        return (self.frame_height_mm - self.overlap_mm) * self.scale / 1000

    @property
    def foot_w(self) -> float:
        return self.frame_width_mm * self.scale / 1000

    @property
    def foot_h(self) -> float:
        return self.frame_height_mm * self.scale / 1000



def is_usable(width, height, overlap, scale) -> bool:
    """All four values present, a positive scale and 0 <= overlap < both frame sides."""
    values = (width, height, overlap, scale)
    if any(v is None or v != v for v in values):
        return False
    return scale > 0 and 0 <= overlap < min(width, height)


# The default layout: a 227 x 173.125 mm frame, 10 mm overlap, at 1:25,000.
DEFAULT = Layout()


class RowSteps:
    """Ground steps read from each row's ``step_w`` and ``step_h`` columns, so that one
    pass can cut every shape under several layouts."""


PER_ROW = RowSteps()


def step_columns(layout) -> tuple:
    """The ground steps ``(W, H)`` of a layout as columns."""
    if isinstance(layout, RowSteps):
        return F.col("step_w"), F.col("step_h")
    return F.lit(layout.step_w), F.lit(layout.step_h)


def layouts_column(layouts: list) -> Column:
    """An array literal of ``(layout_id, scale, step_w, step_h)`` for a short list of
    ``(layout_id, Layout)``; exploding it gives each row one entry per layout."""
    return F.array(*[F.struct(F.lit(lid).alias("layout_id"), F.lit(float(lay.scale)).alias("scale"),
                              F.lit(lay.step_w).alias("step_w"), F.lit(lay.step_h).alias("step_h"))
                     for lid, lay in layouts])


def usable_column(width="frame_width_mm", height="frame_height_mm",
                  overlap="overlap_mm", scale="scale") -> Column:
    """Column form of :func:`is_usable` over a layouts table (NaN counts as missing)."""
    w, h, o, s = (F.col(c) for c in (width, height, overlap, scale))
    present = F.lit(True)
    for c in (w, h, o, s):
        present = present & c.isNotNull() & ~F.isnan(c)
    return F.coalesce(present & (s > 0) & (o >= 0) & (o < F.least(w, h)), F.lit(False))


def ground_sizes(layouts):
    """Adds ``usable`` and the ground step and footprint sizes (null when unusable)."""
    ok = usable_column()
    w, h, o, s = (F.col(c) for c in ("frame_width_mm", "frame_height_mm", "overlap_mm", "scale"))
    return layouts.select(
        "layout_id",
        ok.alias("usable"),
        F.when(ok, (w - o) * s / 1000).alias("step_w"),
        F.when(ok, (h - o) * s / 1000).alias("step_h"),
        F.when(ok, w * s / 1000).alias("foot_w"),
        F.when(ok, h * s / 1000).alias("foot_h"),
    )
