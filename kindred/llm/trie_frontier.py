"""Find word pairs at edit distance 1 by breadth-first traversal of a trie stored as an edge table.

A state (`word`, `position`, `node`, `edits`) means that the word's first `position` characters match the
node's prefix with `edits` edits. At each level, the frontier of all states is joined with the outgoing
edges of their nodes. A state that reaches the end of another word with one edit yields a pair.

Four optimizations keep the frontier small:

- Each word is also inserted reversed into a second trie, and edits are only allowed in the second half
  in either direction (Mihov and Schulz, 2004). This avoids exploring the high-fan-out top of the tries.
- An insertion is found as a deletion from the other word, and a substitution is tried from one side only.
- Edges are path-compressed, so the number of levels depends on a path's branch points, not its length.
  Every query word is itself in the trie, so it first differs from another word at the start of an edge.
- Each edge has a 64-bit Bloom filter of the words in its subtree, which prunes most dead-end states early.

A node has at most one edge per character, so the work is linear in the number of words.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.plans.joins import salted_join
from kindred.plans.scratch import observe_metrics, new_scratch_path, write_table

# A trie key starts with a direction marker and ends with a terminator. A node is identified by its prefix.
_FORWARDS, _BACKWARDS, _END = ">", "<", " "

_IS_TERMINAL = f"endswith(node, '{_END}')"


def _hash_bitmask_sql(word: str) -> str:
    return f"shiftleft(1L, hash({word}) & 63)"


def _build_initial_frontier(vocabulary: DataFrame, min_length: int) -> DataFrame:
    """Return the forward and reversed states of each word, at the greatest depth before any edit is allowed."""
    depth = 1 + min_length // 2
    trie_keys_sql = f"explode(array('{_FORWARDS}' || word || '{_END}', '{_BACKWARDS}' || reverse(word) || '{_END}'))"
    trie_keys = vocabulary.selectExpr(f"{trie_keys_sql} AS word", "n")
    return trie_keys.selectExpr(
        "*", f"{depth} AS position", f"left(word, {depth}) AS node", "0 AS edits"
    )


def _build_level_edges(frontier: DataFrame) -> DataFrame:
    """Return one level's edges, each with its source `node`, its `label`, and its subtree's Bloom filter `below`.

    The states without edits are the words in those nodes' subtrees. Among words with the same next character, the common
    prefix of the min and max is shared by all of them. `node_n` is the count of the word that a terminal edge ends in.
    """
    suffix = "substr(word, position + 1)"
    branches = frontier.filter("edits = 0").groupBy(
        "node", expr("substr(word, position + 1, 1)")
    )
    branch_stats = branches.agg(
        expr(f"min({suffix}) AS least"),
        expr(f"max({suffix}) AS greatest"),
        expr(f"bit_or({_hash_bitmask_sql('word')}) AS below"),
        expr("max(n) AS node_n"),
    )
    candidate_length = "common + shiftleft(1, bit)"
    common_prefix_length = f"""aggregate(sequence(int(log2(length(least))) + 1, 0), 1,
        (common, bit) -> if(left(least, {candidate_length}) = left(greatest, {candidate_length}), {candidate_length}, common))"""
    return branch_stats.selectExpr(
        "node",
        f"if(least = greatest, least, left(least, {common_prefix_length})) AS label",
        "below",
        "node_n",
    )


def _advanced(frontier: DataFrame) -> DataFrame:
    """Advance the frontier by one trie level."""
    joined = salted_join(frontier, _build_level_edges(frontier), "node", "word")
    midpoint = f"(length(word) + int(startswith(word, '{_BACKWARDS}'))) div 2"
    can_edit = f"edits = 0 AND position >= {midpoint}"
    word_char = "substr(word, position + 1, 1)"
    edge_char = "left(label, 1)"
    transitions = joined.selectExpr(
        "*",
        "substr(word, position + 1, length(label)) = label AS follows",
        f"{can_edit} AND {edge_char} != {word_char} AND substr(word, position + 2, length(label)) = label AS deletes",
        f"""{can_edit} AND {edge_char} < {word_char} AND '{_END}' NOT IN ({edge_char}, {word_char})
            AND substr(word, position + 2, length(label) - 1) = substr(label, 2) AS replaces""",
    ).filter("follows OR deletes OR replaces")
    states = transitions.selectExpr(
        "*",
        "explode(if(deletes AND replaces, array(0, 1), array(int(deletes)))) AS skipped",
    )
    states = states.selectExpr(
        "word",
        "n",
        "position + skipped + length(label) AS position",
        "node || label AS node",
        "if(follows, edits, 1) AS edits",
        f"if(endswith(label, '{_END}'), node_n, null) AS node_n",
        "below",
    )
    passes_bloom_filter = (
        f"(below & {_hash_bitmask_sql('node || substr(word, position + 1)')}) != 0"
    )
    return states.filter(
        f"if(edits = 0, NOT {_IS_TERMINAL}, {passes_bloom_filter})"
    ).drop("below")


def find_single_edit_pairs(vocabulary: DataFrame, min_length: int = 1) -> DataFrame:
    """Return all word pairs that differ by one inserted, deleted or substituted code point.

    `vocabulary` must have distinct `word` values, without spaces and at least `min_length` code points long, and
    their counts `n`. Each pair is returned once, in either order, as `word_a`, `n_a`, `word_b` and `n_b`.
    """
    spark = vocabulary.sparkSession
    frontier = _build_initial_frontier(vocabulary, min_length)
    level_paths = []
    while frontier is not None:
        states, observation = observe_metrics(
            _advanced(frontier), walking=f"count_if(NOT {_IS_TERMINAL})"
        )
        level_paths.append(new_scratch_path(spark, "frontier"))
        states = write_table(states, level_paths[-1])
        frontier = (
            states.filter(f"NOT {_IS_TERMINAL}").drop("node_n")
            if observation.get["walking"]
            else None
        )

    def decode_word_sql(trie_key: str) -> str:
        letters = f"substr({trie_key}, 2, length({trie_key}) - 2)"
        return f"if(forwards, {letters}, reverse({letters}))"

    terminal_states = (
        spark.read.schema(states.schema).parquet(*level_paths).filter(_IS_TERMINAL)
    )
    pairs = terminal_states.selectExpr(
        "*", f"startswith(word, '{_FORWARDS}') AS forwards"
    ).selectExpr(
        f"{decode_word_sql('word')} AS word_a",
        "n AS n_a",
        f"{decode_word_sql('node')} AS word_b",
        "node_n AS n_b",
        "forwards",
    )
    # Deduplicate: both tries find a deletion from a run of identical characters that spans the middle of the word.
    return pairs.filter(
        "forwards OR NOT startswith(word_b, left(word_a, int(length(word_a) / 2)))"
    ).drop("forwards")
