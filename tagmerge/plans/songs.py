"""Tables built from raw records: songs, playlists with a four-column key, word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmerge.operators.merge import merge_rows
from tagmerge.operators.shape import bind_by_position, create_table
from tagmerge.plans.tables import PLAYLIST_KEY, SONG_KEY, SONG_SCHEMA, WORD_COLUMNS, read_table
from tagmerge.sources.snapshots import SnapshotStore, read_snapshot
from tagmerge.workspace import new_run_dir


def create_song_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A typed song table, one row per id: each column from the latest record by `ts`.

    Records tied on `ts` give each column its own greatest value; tags are stored as a
    set. Written as the table's first snapshot, only if none exists.
    """
    rows = read_table(spark, data_dir, "song_rows")
    table = create_table(spark, SONG_SCHEMA, SONG_KEY, rows, set_columns=("tags",), order_by=("ts",))
    path = SnapshotStore(spark, new_run_dir(spark, "songs")).create(table, sort_by=list(SONG_KEY))
    return read_snapshot(spark, path)


def collect_song_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag a song was ever given, as one set per song id."""
    rows = read_table(spark, data_dir, "song_rows").select("id", "tags")
    empty = spark.createDataFrame([], "id string, tags array<string>")
    return merge_rows(empty, rows, SONG_KEY, "append", ("tags",))


def upsert_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (id, title, album, artist) with the greatest song_id; NULL key parts rejected."""
    rows = read_table(spark, data_dir, "playlist_rows")
    complete = rows.where(" AND ".join(f"{k} IS NOT NULL" for k in PLAYLIST_KEY))
    return merge_rows(None, complete, PLAYLIST_KEY, "upsert", (), ("song_id",))


def refresh_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playlists whose entries take title, album and artist from the song table.

    Each comes from the song's latest record, as in `create_song_table`; where that has NULL, the
    entry keeps its own. Entries that become equal are one. Entries whose song is not in the
    song table stay as they are and are written to a report beside the result.
    """
    names = PLAYLIST_KEY[1:]
    records = read_table(spark, data_dir, "song_rows").select("id", *names, "ts")
    songs = merge_rows(None, records, SONG_KEY, "upsert", (), names, ("ts",))
    songs = songs.select(F.col("id").alias("song_id"), F.lit(True).alias("_known"), *[F.col(c).alias(f"_{c}") for c in names])
    entries = upsert_playlists(spark, data_dir).join(songs, "song_id", "left")
    root = new_run_dir(spark, "playlists")
    missing = entries.where("song_id IS NOT NULL AND _known IS NULL").select(*PLAYLIST_KEY, "song_id")
    SnapshotStore(spark, f"{root}/_missing_songs").write(missing)
    refreshed = entries.select("id", *[F.coalesce(f"_{c}", c).alias(c) for c in names], "song_id")
    merged = merge_rows(None, refreshed, PLAYLIST_KEY, "upsert", (), ("song_id",))
    return read_snapshot(spark, SnapshotStore(spark, root).write(merged, sort_by=list(PLAYLIST_KEY)))


def save_word_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnamed (word, count) tuples bound by position into a keyed word table, saved as a snapshot.

    Tuples with a NULL word are rejected; a word keeps its greatest count.
    """
    tuples = bind_by_position(read_table(spark, data_dir, "word_tuples"), WORD_COLUMNS)
    words = merge_rows(None, tuples.where(F.col("word").isNotNull()), ("word",), "upsert", (), ("cnt",))
    path = SnapshotStore(spark, new_run_dir(spark, "words")).write(words, sort_by=["word"])
    return read_snapshot(spark, path)
