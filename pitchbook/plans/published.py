"""Views that other sessions query by name: the schedule, the squads and the shop's products."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from pitchbook.sources.sinks import newest_rows_sql
from pitchbook.sources.tables import DEFAULT_AS_OF, TABLES

#: The part that holds all rows of a published table.
WHOLE = "all"

#: Columns and query of each view; tables stand in braces.
VIEWS = {
    "schedule": (
        ("address", "beginning time", "price", "places_left"),
        """
        SELECT s.address, date_format(m.start_time, 'dd MMMM, HH:mm') AS beginning, t.price,
               s.max_players - coalesce(n.signups, 0) AS places_left
        FROM (SELECT *, hour(start_time) * 3600 + minute(start_time) * 60 + second(start_time) AS at FROM {match_offer}
              WHERE start_time BETWEEN TIMESTAMP_NTZ '{as_of}' AND TIMESTAMP_NTZ '{until}') m
        LEFT JOIN {stadiums} s ON s.id = m.stadium_id
        LEFT JOIN {tariffs} t ON t.stadium_id = m.stadium_id AND CASE WHEN t.tarif_starts <= t.tarif_ends
            THEN m.at BETWEEN t.tarif_starts AND t.tarif_ends ELSE m.at >= t.tarif_starts OR m.at <= t.tarif_ends END
        LEFT JOIN (SELECT match_id, count(*) AS signups FROM {matches_players} GROUP BY match_id) n ON n.match_id = m.id
        """,
    ),
    "squads": (
        ("start_time", "address", "firstname", "lastname"),
        """
        SELECT m.start_time, s.address, p.firstname, p.lastname
        FROM {matches_players} mp JOIN {match_offer} m ON m.id = mp.match_id AND m.start_time > TIMESTAMP_NTZ '{as_of}'
        LEFT JOIN {stadiums} s ON s.id = m.stadium_id
        LEFT JOIN (SELECT id, first(firstname) AS firstname, first(lastname) AS lastname FROM {players} GROUP BY id) p
            ON p.id = mp.player_id
        """,
    ),
    "prod": (
        ("product_name", "catalog_name"),
        "SELECT p.name AS product, c.name AS catalog FROM {products} p LEFT JOIN {catalogs} c ON c.id = p.catalog_id",
    ),
}


def publish_views(spark: SparkSession, tables: str, namespace: str, as_of: datetime = DEFAULT_AS_OF, days: int = 10) -> list[str]:
    """Create or replace the views in ``namespace``, over the tables that ``replace_part`` keeps under ``tables``.

    A view holds no data.  Each query on it looks up the tables' newest
    versions, so every session sees the current rows without a refresh.
    Returns the views' names.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    sources = {name: f"({newest_rows_sql(f'{tables}/{name}', WHOLE, spec.columns)})" for name, spec in TABLES.items()}
    for name, (columns, query) in VIEWS.items():
        listed = ", ".join(f"`{column}`" for column in columns)
        text = query.format(**sources, as_of=as_of, until=as_of + timedelta(days=days))
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} ({listed}) AS {text}")
    return [f"{namespace}.{name}" for name in VIEWS]
