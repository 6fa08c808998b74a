"""Render the hit report as a self-contained HTML page with metrics, a box plot and a link to the outlier listing."""

from __future__ import annotations

import math
from collections.abc import Iterable
from html import escape

from pyspark.sql import Row

_METRIC_LABELS = {
    "row_count": "Visits",
    "counted_rows": "Visits with a hit count",
    "min_hits": "Minimum",
    "q1": "First quartile",
    "median_hits": "Median",
    "mean_hits": "Mean",
    "q3": "Third quartile",
    "max_hits": "Maximum",
    "std_hits": "Standard deviation",
    "outlier_rows": "Visits above the hit limit",
}
_STYLE = (
    "body{font:15px system-ui;max-width:50em;margin:2em auto}table{border-collapse:collapse}"
    "td,th{border-bottom:1px solid #ccc;padding:.3em 1em;text-align:right}td:first-child{text-align:left}"
)
_PLOT_WIDTH, _PLOT_MARGIN = 720, 20


def render_hit_page(metrics: Row) -> str:
    """Render the HTML page for one row returned by `compute_hit_distribution`."""
    sections = ["<h1>Hits per visit</h1>"]
    if metrics["counted_rows"]:
        sections.append(_render_box_plot(metrics))
        sections.append(
            _render_table(
                ("Figure", "Value"),
                [(label, metrics[name]) for name, label in _METRIC_LABELS.items()],
            )
        )
    else:
        sections.append("<p>No visit has a hit count.</p>")
    if outlier_count := metrics["outlier_rows"]:
        sections.append(
            f'<p>The folder <a href="outliers/">outliers</a> lists all {outlier_count}, most hits first.</p>'
        )
    head = f'<!doctype html><meta charset="utf-8"><title>Hits per visit</title><style>{_STYLE}</style>'
    return "\n".join([head, *sections])


def _render_table(headers: Iterable[str], rows: Iterable[Iterable[object]]) -> str:
    def render_row(tag: str, values: Iterable[object]) -> str:
        texts = (
            f"{value:.2f}" if isinstance(value, float) else escape(str(value))
            for value in values
        )
        return "<tr>" + "".join(f"<{tag}>{text}</{tag}>" for text in texts) + "</tr>"

    return "\n".join(
        [
            "<table>",
            render_row("th", headers),
            *(render_row("td", row) for row in rows),
            "</table>",
        ]
    )


def _render_box_plot(metrics: Row) -> str:
    """Render a horizontal box plot, using a log scale so that outliers do not compress the box into a line."""
    axis_max = max(metrics["max_hits"], 1)

    def scale_x(hits: float) -> int:
        return _PLOT_MARGIN + round(
            (_PLOT_WIDTH - 2 * _PLOT_MARGIN) * math.log1p(hits) / math.log1p(axis_max)
        )

    q1, median, q3 = (scale_x(metrics[name]) for name in ("q1", "median_hits", "q3"))
    ticks = [0, *(10**power for power in range(len(str(axis_max))))]
    shapes = [
        f'<path d="M{scale_x(metrics["whisker_low"])} 40H{scale_x(metrics["whisker_high"])}"/>',
        f'<rect x="{q1}" y="20" width="{q3 - q1}" height="40" fill="#d6e4f5"/>',
        f'<path d="M{median} 20V60" stroke-width="3"/>',
        *(
            f'<circle cx="{x}" cy="40" r="3"/>'
            for x in sorted(set(map(scale_x, metrics["flier_values"])))
        ),
    ]
    labels = [
        f'<text x="{scale_x(tick)}" y="85" text-anchor="middle">{tick}</text>'
        for tick in ticks
    ]
    return (
        f'<figure><svg viewBox="0 0 {_PLOT_WIDTH} 95" role="img"><g stroke="#24548f" fill="none">{"".join(shapes)}</g>'
        f"{''.join(labels)}</svg><figcaption>Hits per visit, on a logarithmic scale</figcaption></figure>"
    )
