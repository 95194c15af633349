"""Clipping of polygons by axis-parallel lines, the one geometric kernel of the cut.

A multipolygon here is a list of polygons; a polygon is a list of rings, shell first;
a ring is an ``(n, 2)`` float64 array without its closing point.

The cut keeps one side of a line ``v = c`` (``v`` is x or y). Rings are split into the
chains that lie strictly on the kept side; the chains are then joined along the line,
walking with the kept side on the left, so that pieces which separate stay separate
polygons instead of being bridged by zero-width seams. Vertices lying on the line count
as outside, which is the same as moving the line an infinitesimal step into the kept
side: boundaries lying on a cut line leave no line residue, and ties along the line are
broken by the slope of the crossing edge. The crossing coordinate on the cut axis is the
line's own value, never interpolated, and the other coordinate is interpolated from the
edge's endpoints in a fixed order, so the two sides of one cut share their vertices
exactly.
"""

from __future__ import annotations

import numpy as np

Ring = np.ndarray
Polygon = list
MultiPolygon = list


def ring_area2(ring: Ring) -> float:
    """Twice the signed area of a ring, fanned from its first vertex (local origin)."""
    if len(ring) < 3:
        return 0.0
    d = ring[1:] - ring[0]
    return float(np.sum(d[:-1, 0] * d[1:, 1] - d[1:, 0] * d[:-1, 1]))


def clean_ring(ring: Ring) -> Ring:
    """Drops the closing point and consecutive repeated vertices."""
    if len(ring) == 0:
        return ring.reshape(0, 2)
    keep = np.empty(len(ring), dtype=bool)
    keep[0] = True
    np.logical_or(ring[1:, 0] != ring[:-1, 0], ring[1:, 1] != ring[:-1, 1], out=keep[1:])
    ring = ring[keep]
    while len(ring) > 1 and ring[0, 0] == ring[-1, 0] and ring[0, 1] == ring[-1, 1]:
        ring = ring[:-1]
    return ring


def prepare(polygons: MultiPolygon) -> MultiPolygon:
    """Cleans rings and orients them: shells counter-clockwise, holes clockwise.

    Rings with fewer than three distinct vertices or no area are dropped; a polygon
    whose shell is dropped is dropped with its holes.
    """
    out = []
    for poly in polygons:
        rings = []
        for k, ring in enumerate(poly):
            ring = clean_ring(np.asarray(ring, dtype=np.float64).reshape(-1, 2))
            if len(ring) < 3:
                if k == 0:
                    break
                continue
            a2 = ring_area2(ring)
            if a2 == 0.0:
                if k == 0:
                    break
                continue
            if (k == 0) != (a2 > 0):
                ring = ring[::-1].copy()
            rings.append(ring)
        if rings and len(rings[0]) >= 3 and ring_area2(rings[0]) > 0:
            out.append(rings)
    return out


def _crossing(p: np.ndarray, q: np.ndarray, axis: int, c: float):
    """Point where edge p-q meets the line v = c, and the edge's du/dv.

    p and q lie on opposite sides, or one of them on the line. The result does not
    depend on the order of p and q.
    """
    u = 1 - axis
    lo, hi = (p, q) if (p[axis], p[u]) <= (q[axis], q[u]) else (q, p)
    dv = hi[axis] - lo[axis]
    du = hi[u] - lo[u]
    slope = du / dv
    if lo[axis] == c:
        cu = lo[u]
    elif hi[axis] == c:
        cu = hi[u]
    else:
        cu = lo[u] + du * ((c - lo[axis]) / dv)
    pt = np.empty(2)
    pt[axis] = c
    pt[u] = cu
    return pt, cu, slope


def _point_in_ring(pt: np.ndarray, ring: Ring) -> bool:
    x, y = pt
    xs, ys = ring[:, 0], ring[:, 1]
    xn, yn = np.roll(xs, -1), np.roll(ys, -1)
    cond = (ys > y) != (yn > y)
    with np.errstate(divide="ignore", invalid="ignore"):
        xc = xs + (y - ys) * (xn - xs) / (yn - ys)
    return bool(np.count_nonzero(cond & (x < xc)) % 2)


def stats(polygons: MultiPolygon):
    """Bounding box and area (holes subtracted) of prepared polygons."""
    if not polygons:
        return None
    pts = np.vstack([poly[0] for poly in polygons])
    area2 = sum(ring_area2(r) for poly in polygons for r in poly)
    return (float(pts[:, 0].min()), float(pts[:, 1].min()),
            float(pts[:, 0].max()), float(pts[:, 1].max()), area2 / 2.0)


def _crossings(a: np.ndarray, b: np.ndarray, sa: int, sb: int, axis: int, edges: np.ndarray):
    """Lines met by edge a-b, in travel order, as (line index, point, u, slope).

    ``sa`` and ``sb`` are the endpoints' positions: ``2k`` strictly inside band k,
    ``2j + 1`` on line j.
    """
    step = 1 if sb > sa else -1
    first = sa if sa % 2 else sa + step
    last = sb if sb % 2 else sb - step
    out = []
    u = 1 - axis
    for t in range(first, last + step, 2 * step):
        j = (t - 1) // 2
        c = float(edges[j])
        if t == sa:
            pt = a.copy()
        elif t == sb:
            pt = b.copy()
        else:
            pt, _, _ = _crossing(a, b, axis, c)
        dv = b[axis] - a[axis]
        out.append((j, pt, pt[u], (b[u] - a[u]) / dv))
    return out


def _band_chains(poly: Polygon, axis: int, edges: np.ndarray, build: bool = True):
    """Splits one polygon's rings at every edge in one pass.

    Returns, per band (1-based), its chains as ``(points, entry, exit)`` where entry and
    exit are ``(line index, u, slope)``, and the rings lying strictly inside it. Without
    ``build`` a chain is ``(ring, start, stop, entry point, exit point, entry, exit)``:
    its inner vertices are ``ring[start:stop]``, nothing is copied.
    """
    nb = len(edges) - 1
    chains = {}
    whole = {}
    for k_ring, ring in enumerate(poly):
        v = ring[:, axis]
        s = np.searchsorted(edges, v, "left") + np.searchsorted(edges, v, "right")
        n = len(ring)
        change = np.flatnonzero(s != np.concatenate((s[1:], s[:1])))
        if len(change) == 0:
            if s[0] % 2 == 0 and 1 <= s[0] // 2 <= nb:
                whole.setdefault(int(s[0]) // 2, []).append((k_ring, ring))
            continue
        # start the walk just after the first change, so no run wraps around the end
        rot = int(change[0]) + 1
        r = np.concatenate((ring[rot:], ring[:rot]))
        sr = np.concatenate((s[rot:], s[:rot]))
        order = [n - 1] + [int(c) - rot for c in change[1:]]
        pending_exit = None
        open_chain = None   # (band, entry crossing, first vertex)

        def add(band, entry, start, stop, exit_):
            if not 1 <= band <= nb:
                return
            if not build:
                chains.setdefault(band, []).append((r, start, stop, entry[1], exit_[1], entry, exit_))
                return
            pts = np.concatenate((entry[1].reshape(1, 2), r[start:stop], exit_[1].reshape(1, 2)))
            chains.setdefault(band, []).append(
                (pts, (entry[0], entry[2], entry[3]), (exit_[0], exit_[2], exit_[3])))

        for idx, c in enumerate(order):
            a, b = r[c], r[(c + 1) % n]
            sa, sb = int(sr[c]), int(sr[(c + 1) % n])
            xs = _crossings(a, b, sa, sb, axis, edges)
            if idx == 0:
                pending_exit = xs[0] if sa % 2 == 0 else None
            elif open_chain is not None:
                band, entry, start = open_chain
                add(band, entry, start, c + 1, xs[0])
                open_chain = None
            for x0, x1 in zip(xs[:-1], xs[1:]):
                add(max(x0[0], x1[0]), x0, 0, 0, x1)
            open_chain = (sb // 2, xs[-1], (c + 1) % n) if sb % 2 == 0 else None
        if open_chain is not None and pending_exit is not None:
            band, entry, start = open_chain
            add(band, entry, start, n, pending_exit)
    return chains, whole


def split_bands(polygons: MultiPolygon, axis: int, edges, only=None) -> list:
    """Cuts prepared polygons into the bands between consecutive edges in one pass.

    Same result as clipping each band ``edges[k-1] <= v <= edges[k]`` in turn, but each
    ring is walked once: vertices are placed against all edges at once, only the edges
    that change band are visited, and the chains of each band are then joined along
    its lower and upper lines. Returns ``(band, pieces)`` for bands with area, 1-based;
    with ``only``, just for the bands in that set.
    """
    edges = np.asarray(edges, dtype=np.float64)
    d_lo = 1.0 if axis == 1 else -1.0   # walk along a band's lower line (kept side above)
    d_hi = -d_lo                         # and along its upper line (kept side below)
    result = {}
    for poly in polygons:
        chains, whole = _band_chains(poly, axis, edges)
        for band in set(chains) | set(whole):
            if only is not None and band not in only:
                continue
            pieces = result.setdefault(band, [])
            rings_whole = whole.get(band, [])
            if any(k == 0 for k, _ in rings_whole):
                pieces.append([rg for _, rg in sorted(rings_whole, key=lambda t: t[0])])
                continue
            events = []
            for cid, (_, entry, exit_) in enumerate(chains.get(band, [])):
                for kind, (j, uu, sl) in ((0, exit_), (1, entry)):
                    if j == band - 1:
                        events.append((0, d_lo * uu, d_lo * sl, kind, cid))
                    else:
                        events.append((1, d_hi * uu, -d_hi * sl, kind, cid))
            shells = _link([c[0] for c in chains.get(band, [])], events)
            if not shells:
                continue
            for _, hole in rings_whole:
                if len(shells) == 1:
                    shells[0].append(hole)
                    continue
                # a hole may touch its shell at vertices; the middles of its edges lie inside
                middles = (np.asarray(hole)[:-1] + np.asarray(hole)[1:]) / 2
                max(shells, key=lambda sp: sum(bool(_point_in_ring(m, sp[0])) for m in middles)).append(hole)
            pieces.extend(shells)
    return [(band, result[band]) for band in sorted(result) if result[band]]


def band_stats(polygons: MultiPolygon, axis: int, edges) -> list:
    """Bounding box and area of each band's piece, without building the pieces.

    A piece's boundary is its chains plus segments along the band lines, each from an
    exit to the next entry. The shoelace terms of those segments sum to
    ``c * (sum of exit u - sum of entry u)`` on a line ``v = c`` whatever the pairing, so
    the area needs no linking; a chain's own terms come from prefix sums over its ring.
    Returns ``(band, (xmin, ymin, xmax, ymax, area))`` for bands with area, 1-based.
    """
    edges = np.asarray(edges, dtype=np.float64)
    acc = {}
    u = 1 - axis
    for poly in polygons:
        ox, oy = poly[0][0]
        chains, whole = _band_chains(poly, axis, edges, build=False)
        prefix = {}
        for band in set(chains) | set(whole):
            a = acc.setdefault(band, [np.inf, np.inf, -np.inf, -np.inf, 0.0])
            for k, ring in whole.get(band, []):
                if k == 0:
                    lo, hi = ring.min(axis=0), ring.max(axis=0)
                    a[0], a[1] = min(a[0], lo[0]), min(a[1], lo[1])
                    a[2], a[3] = max(a[2], hi[0]), max(a[3], hi[1])
                a[4] += ring_area2(ring)
            x0, y0, x1, y1, area2 = a
            for r, start, stop, ep, xp, entry, exit_ in chains.get(band, []):
                ex, ey = float(ep[0]), float(ep[1])
                xx, xy = float(xp[0]), float(xp[1])
                if stop > start:
                    key = id(r)
                    if key not in prefix:
                        dx, dy = r[:, 0] - ox, r[:, 1] - oy
                        terms = dx[:-1] * dy[1:] - dx[1:] * dy[:-1]
                        prefix[key] = (np.concatenate([[0.0], np.cumsum(terms)]), dx, dy)
                    cs, dx, dy = prefix[key]
                    body = r[start:stop]
                    lo, hi = body.min(axis=0), body.max(axis=0)
                    x0, y0 = min(x0, lo[0], ex, xx), min(y0, lo[1], ey, xy)
                    x1, y1 = max(x1, hi[0], ex, xx), max(y1, hi[1], ey, xy)
                    fx, fy, lx, ly = dx[start], dy[start], dx[stop - 1], dy[stop - 1]
                    area2 += ((ex - ox) * fy - fx * (ey - oy)) + (cs[stop - 1] - cs[start]) \
                        + (lx * (xy - oy) - (xx - ox) * ly)
                else:
                    x0, y0 = min(x0, ex, xx), min(y0, ey, xy)
                    x1, y1 = max(x1, ex, xx), max(y1, ey, xy)
                    area2 += (ex - ox) * (xy - oy) - (xx - ox) * (ey - oy)
                # segments exit -> entry along the band lines
                for j, uu, sign in ((exit_[0], exit_[2], 1.0), (entry[0], entry[2], -1.0)):
                    if axis == 1:
                        area2 += sign * (edges[j] - oy) * (uu - ox)
                    else:
                        area2 -= sign * (edges[j] - ox) * (uu - oy)
            a[:] = [x0, y0, x1, y1, area2]
    out = []
    for band in sorted(acc):
        a = acc[band]
        if a[4] > 0:
            out.append((band, (a[0], a[1], a[2], a[3], a[4] / 2.0)))
    return out


def centred_edges(lo: float, hi: float, step: float) -> list:
    """Edges of ``floor((hi - lo) / step) + 1`` bands of ``step`` centred on [lo, hi].

    Computed as ``centre + (k - n / 2) * step``, the same expression the DataFrame side
    uses, so both give identical edges.
    """
    n = int(np.floor((hi - lo) / step)) + 1
    centre = (lo + hi) / 2
    return [centre + (k - n / 2) * step for k in range(n + 1)]


def sheet_stats(polygons: MultiPolygon, row_edges, step_w: float) -> list:
    """The sheets of one oversized shape as ``(row, col, (xmin, ymin, xmax, ymax, area))``.

    Rows are measured first; only rows wider than ``step_w`` are built, since each one's
    own box decides its columns, and their cells are measured without building them.
    """
    rows = band_stats(polygons, 1, row_edges)
    wide = {row for row, box in rows if box[2] - box[0] > step_w}
    pieces = dict(split_bands(polygons, 1, row_edges, only=wide)) if wide else {}
    out = []
    for row, box in rows:
        if row in wide:
            piece = pieces.get(row)
            if piece:
                b = stats(piece)
                for col, cell in band_stats(piece, 0, centred_edges(b[0], b[2], step_w)):
                    out.append((row, col, cell))
        else:
            out.append((row, 1, box))
    return out


def _link(chains: list, events: list) -> list:
    """Joins chains into shells: each exit continues at the next entry along its line."""
    link = {}
    for side in (0, 1):
        pending, leftover = [], []
        for _, _, _, kind, cid in sorted(e for e in events if e[0] == side):
            if kind == 0:
                pending.append(cid)
            elif pending:
                link[pending.pop(0)] = cid
            else:
                leftover.append(cid)
        for cid in pending:
            if leftover:
                link[cid] = leftover.pop(0)
    shells, seen = [], set()
    for start in range(len(chains)):
        if start in seen:
            continue
        parts, cur = [], start
        while cur is not None and cur not in seen:
            seen.add(cur)
            parts.append(chains[cur])
            cur = link.get(cur)
        ring = clean_ring(np.concatenate(parts) if len(parts) > 1 else parts[0])
        if len(ring) >= 3 and ring_area2(ring) > 0:
            shells.append([ring])
    return shells


def sheet_pieces_of(polygons: MultiPolygon, row_edges, step_w: float) -> list:
    """The sheets of one oversized shape as ``(row, col, pieces)``, in sheet order.

    Each row is cut from the shape, and a row wider than ``step_w`` is cut again into
    columns centred on its own bounding box.
    """
    out = []
    for row, piece in split_bands(polygons, 1, row_edges):
        box = stats(piece)
        if box[2] - box[0] > step_w:
            for col, cell in split_bands(piece, 0, centred_edges(box[0], box[2], step_w)):
                out.append((row, col, cell))
        else:
            out.append((row, 1, piece))
    return out
