import datetime as dt
import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from demostar.session import build_session
    s = build_session("local[*]", app_name="tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


T0 = dt.datetime(2020, 3, 1, 12, 0, 0)


def feed_rows(lines, category=False):
    """Feed lines from short tuples: (extract_id, days after T0, sexo, tempo, codespazo, daton[, label])."""
    out = []
    for ln in lines:
        ext, days, sexo, tempo, area, daton = ln[:6]
        row = {
            "extract_id": ext, "extracted_at": T0 + dt.timedelta(days=days), "sexo": sexo,
            "codtempo": None if tempo is None else str(tempo), "tempo": tempo, "codespazo": area,
            "espazo": f"Area {area}", "daton": daton,
            "datot": "" if daton is None else str(daton),
        }
        if category:
            row["label"] = ln[6]
        out.append(row)
    return out


def write_feed(spark, folder, feed, lines):
    """Write a small landed feed table under ``folder``."""
    from demostar.specs import feed_schema
    schema = feed_schema(feed)
    rows = feed_rows(lines, category=feed.category is not None)
    cat = feed.category.feed_column if feed.category else None
    tuples = [tuple(r["label"] if (cat and f.name == cat) else r[f.name] for f in schema.fields) for r in rows]
    spark.createDataFrame(tuples, schema).write.mode("overwrite").parquet(f"{folder}/{feed.table}.parquet")


def write_table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
