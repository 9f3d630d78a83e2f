"""Streaming post jobs: windows on creation time with a lateness allowance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.plans.posts import TRACKED_TERMS, tracked_posts
from windrow.sources.statuses import POST_COLUMNS, parse_deletions, parse_statuses
from windrow.streaming.sinks import merged_table


def tweets_per_user_stream(feed: DataFrame, size: str = "30 seconds", lateness: str = "30 minutes",
                           terms=TRACKED_TERMS) -> DataFrame:
    """Tracked posts per user and window of creation time, from a stream of raw statuses.

    Posts may arrive well after they were created; the watermark trails the
    newest creation time by ``lateness`` so none is dropped while its window
    can still change, and each window is emitted once it closes (append mode).
    """
    posts, _ = parse_statuses(feed)
    tracked = tracked_posts(posts, terms).withWatermark("created_at", lateness)
    out = tracked.groupBy("user_name", F.window("created_at", size).alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
    return out.select("user_name", F.col("w.start").alias("window_start"), "cnt")


# ---------------------------------------------------------------- table of posts

def surviving_posts(spark: SparkSession, feed: DataFrame, checkpoint: str, table: str) -> DataFrame:
    """The posts of a stream of raw statuses that nobody has deleted, one row per post.

    The table holds a row for every post and every deletion notice seen.  A
    notice takes the post's content out of the table for good, also if the post
    arrives after it.  Of several deliveries of a post the latest counts, so
    neither the order of messages nor repeats matter.  Returns the latest version
    without the marks of deleted posts.
    """
    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        posts, _ = parse_statuses(batch)
        found = posts.select("tweet_id", F.struct("received_at", "feed_id", *[c for c in POST_COLUMNS if c not in ("received_at", "feed_id", "tweet_id")]).alias("post"), F.lit(False).alias("deleted"))
        known = found.unionByName(parse_deletions(batch).withColumn("deleted", F.lit(True)), allowMissingColumns=True)
        known = known if current is None else current.unionByName(known)
        latest = F.max_by("post", F.when(F.col("post").isNotNull(), F.struct("post.received_at", "post.feed_id")))
        return known.groupBy("tweet_id").agg(latest.alias("post"), F.max("deleted").alias("deleted")).withColumn("post", F.when(~F.col("deleted"), F.col("post")))

    kept = merged_table(spark, feed, checkpoint, table, merge).where("post is not null")
    return kept.select("tweet_id", *[f"post.{c}" for c in POST_COLUMNS if c not in ("feed_id", "tweet_id")])


# ---------------------------------------------------------------- stateful count windows

COUNT_WINDOW_SCHEMA = ("user_name string, window_no long, first_created_at timestamp, "
                       "last_created_at timestamp, cnt long")
COUNT_STATE_SCHEMA = "done long, pending long, first_at timestamp"


def _count_window_state(size: int):
    def step(key, batches, state):
        import pandas as pd

        rows = pd.concat(list(batches)).sort_values(["created_at", "tweet_id", "feed_id"], kind="stable")
        done, pending, first_at = state.get if state.exists else (0, 0, None)
        out = []
        for created in rows["created_at"].tolist():
            if pending == 0:
                first_at = created
            pending += 1
            if pending == size:
                done += 1
                out.append((key[0], done, first_at, created, size))
                pending, first_at = 0, None
        state.update((done, pending, first_at))
        yield pd.DataFrame(out, columns=["user_name", "window_no", "first_created_at", "last_created_at", "cnt"])

    return step


def tweets_count_window_stream(feed: DataFrame, size: int = 5, terms=TRACKED_TERMS) -> DataFrame:
    """One row per ``size`` tracked posts of a user, from a stream of raw statuses.

    State per user is the number of windows emitted, the posts of the open
    window and its first creation time, so it stays constant in size.  Each
    micro-batch's posts of a user are ordered by (created_at, tweet_id,
    feed_id) before counting; posts must arrive in creation order across batches.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    posts, _ = parse_statuses(feed)
    tracked = tracked_posts(posts, terms).select("user_name", "created_at", "tweet_id", "feed_id")
    return tracked.groupBy("user_name").applyInPandasWithState(
        _count_window_state(size), COUNT_WINDOW_SCHEMA, COUNT_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


SLIDING_SCHEMA = ("user_name string, post_no long, cnt long, first_created_at timestamp, "
                  "last_created_at timestamp")
SLIDING_STATE_SCHEMA = "seen long, recent array<timestamp>"


def _sliding_state(size: int, slide: int):
    def step(key, batches, state):
        import pandas as pd

        rows = pd.concat(list(batches)).sort_values(["created_at", "tweet_id", "feed_id"], kind="stable")
        seen, recent = state.get if state.exists else (0, [])
        recent = list(recent)
        out = []
        for created in rows["created_at"].tolist():
            seen += 1
            recent.append(created)
            if len(recent) > size:
                recent.pop(0)
            if seen % slide == 0:
                out.append((key[0], seen, len(recent), recent[0], recent[-1]))
        state.update((seen, recent))
        yield pd.DataFrame(out, columns=["user_name", "post_no", "cnt", "first_created_at", "last_created_at"])

    return step


def tweets_sliding_count_stream(feed: DataFrame, size: int = 10, slide: int = 5, terms=TRACKED_TERMS) -> DataFrame:
    """At every ``slide``-th tracked post of a user, the posts among the last ``size``, on a stream.

    State per user is the post count and the creation times of the last
    ``size`` posts (a ring of bounded length).  Posts must arrive in creation
    order across micro-batches; within a batch they are sorted first.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    posts, _ = parse_statuses(feed)
    tracked = tracked_posts(posts, terms).select("user_name", "created_at", "tweet_id", "feed_id")
    return tracked.groupBy("user_name").applyInPandasWithState(
        _sliding_state(size, slide), SLIDING_SCHEMA, SLIDING_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
