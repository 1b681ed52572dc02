"""Column expressions for names and paths.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and run wherever the rows are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (spaces, tabs, no-break spaces).
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def trim_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def fold(c: Column) -> Column:
    """Header folding for matching: trimmed and lower-cased. Inner spaces,
    hyphens and underscores stay significant."""
    return F.lower(trim_unicode(c))


def sanitize_identifier(c: Column) -> Column:
    """Safe identifier: every character that is not a Unicode letter, a decimal
    digit or '_' becomes '_' (runs are kept), a leading digit gains a '_'
    prefix, and NULL or '' gives '_'. Case is kept."""
    replaced = F.regexp_replace(c, r"[^\p{L}\p{Nd}_]", "_")
    return (
        F.when(c.isNull() | (c == ""), F.lit("_"))
        .when(replaced.rlike(r"^\p{Nd}"), F.concat(F.lit("_"), replaced))
        .otherwise(replaced)
    )


def file_name(path: Column) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(path, "/", -1)


def stem(name: Column) -> Column:
    """File name without its last extension: '' for '.hidden', the whole name
    when there is no '.'."""
    return F.when(F.instr(name, ".") > 0, F.regexp_extract(name, r"(?s)^(.*)\.[^.]*$", 1)).otherwise(name)


def stem_hash(name: Column) -> Column:
    """First 8 lower-case hex digits of SHA-256 over the UTF-8 stem."""
    return F.substring(F.sha2(stem(name), 256), 1, 8)


def extension(name: Column) -> Column:
    """The file name from its last '.' on, lower-cased; '' without a '.'."""
    return F.lower(F.regexp_extract(name, r"(?s)(\.[^.]*)$", 1))


def glob_regex(pattern: Column) -> Column:
    """Translate a file-name glob into an anchored Java regex: '*' is any run
    of characters, '?' exactly one, everything else literal."""
    quoted = F.concat(F.lit(r"\Q"), F.regexp_replace(pattern, r"\\E", r"\\E\\\\E\\Q"), F.lit(r"\E"))
    star = F.regexp_replace(quoted, r"\*", r"\\E.*\\Q")
    return F.concat(F.lit("(?s)^"), F.regexp_replace(star, r"\?", r"\\E.\\Q"), F.lit(r"\z"))


def resolve_folder(folder: Column) -> Column:
    """Lexically fold a relative folder: drop empty and '.' segments and let
    each '..' remove the previous kept segment. Returns
    ``struct(kept array<string>, escaped boolean)``; ``escaped`` is true when a
    '..' had nothing to remove."""
    init = F.struct(
        F.array().cast("array<string>").alias("kept"),
        F.lit(False).alias("escaped"),
    )

    def step(acc: Column, seg: Column) -> Column:
        kept, escaped = acc["kept"], acc["escaped"]
        size = F.size(kept)
        pop = F.when(
            size > 0,
            F.struct(F.slice(kept, 1, size - 1).alias("kept"), escaped.alias("escaped")),
        ).otherwise(F.struct(kept.alias("kept"), F.lit(True).alias("escaped")))
        push = F.struct(F.concat(kept, F.array(seg)).alias("kept"), escaped.alias("escaped"))
        return F.when((seg == "") | (seg == "."), acc).when(seg == "..", pop).otherwise(push)

    return F.aggregate(F.split(folder, "/"), init, step)


def contained_folder(folder: Column) -> tuple[Column, Column]:
    """``(resolved, inside)`` for a manifest folder relative to the data root.

    ``inside`` is false for absolute folders ('/x' or a drive letter), for a
    '..' with nothing to remove, and for NULL or empty results; ``resolved``
    is the kept segments joined by '/', NULL when not inside. Segments are
    compared whole, so '..x' is an ordinary folder name."""
    folded = resolve_folder(folder)
    absolute = folder.startswith("/") | folder.rlike(r"^[A-Za-z]:")
    inside = (
        folder.isNotNull()
        & ~absolute
        & ~folded["escaped"]
        & (F.size(folded["kept"]) > 0)
    )
    inside = F.coalesce(inside, F.lit(False))
    resolved = F.when(inside, F.array_join(folded["kept"], "/"))
    return resolved, inside


def ancestor_folders(path: Column) -> Column:
    """Every folder that contains ``path``: 'a/b/f.csv' gives ['a', 'a/b']."""
    segs = F.split(path, "/")
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(segs) - 1, F.lit(1))),
        lambda i: F.when(i < F.size(segs), F.array_join(F.slice(segs, 1, i), "/")),
    )
