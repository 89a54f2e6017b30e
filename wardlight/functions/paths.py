"""Column expressions for file system paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path_segments(path: Column) -> Column:
    """Split a path into its non-empty segments."""
    return F.array_remove(F.split(path, "/"), "")


def normalize_path(path: Column) -> Column:
    """Resolve ``.``, ``..`` and repeated or trailing slashes.

    A path that starts with neither "/" nor "." stays relative and is prefixed with "./".
    A path with no remaining segments becomes "/".
    """

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    def join_segments(acc: Column) -> Column:
        root = F.when(path.startswith("/") | path.startswith("."), "/").otherwise("./")
        return F.when(F.size(acc) == 0, "/").otherwise(
            F.concat(root, F.array_join(acc, "/"))
        )

    initial = F.array().cast("array<string>")
    resolved = F.aggregate(
        F.array_remove(path_segments(path), "."), initial, apply_segment, join_segments
    )
    # Fast path: most logged paths are canonical, and these checks are far cheaper than the fold.
    needs_normalizing = path.contains("//") | path.contains("/.") | path.endswith("/")
    return F.when(path.startswith("/") & ~needs_normalizing, path).otherwise(resolved)


def ancestors(path: Column) -> Column:
    """Return the ancestors of a canonical absolute path: "/a/b/c" gives "/", "/a" and "/a/b"."""

    def ancestor_at_depth(_: Column, depth: Column) -> Column:
        prefix = F.call_function("substring_index", path, F.lit("/"), depth + 1)
        return F.when(depth == 0, "/").otherwise(prefix)

    return F.transform(path_segments(path), ancestor_at_depth)
