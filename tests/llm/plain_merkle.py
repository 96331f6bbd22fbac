"""In-memory reference implementation of the Merkle manifest, built level by level."""

import hashlib

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(
        *(
            "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
            for name in FIELDS
        )
    )


def fold(node, proof):
    for step in proof:
        node = digest(step["left"], node, step["right"])
    return node


def tree(nodes, fanout):
    """Return the root hash and the inclusion proof of each input node."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, position in zip(proofs, positions):
            siblings, offset = sibling_groups[position // fanout], position % fanout
            proof.append(
                {
                    "left": "".join(siblings[:offset]),
                    "right": "".join(siblings[offset + 1 :]),
                }
            )
        nodes, positions = [digest(*siblings) for siblings in sibling_groups], [
            position // fanout for position in positions
        ]
    return nodes[0], proofs


def manifest(rows, fanout=2):
    """Yield a (row, manifest entry) pair for each row."""
    langs = sorted(
        {row["lang"] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, leaf(row))
    )
    shards = [[row for row in sorted_rows if row["lang"] == lang] for lang in langs]
    trees = [tree([leaf(row) for row in shard], fanout) for shard in shards]
    root, subroot_proofs = tree([subroot for subroot, _ in trees], fanout)
    for shard, (subroot, proofs), subroot_proof in zip(shards, trees, subroot_proofs):
        for row, proof in zip(shard, proofs):
            digests = {"leaf": leaf(row), "subroot": subroot, "root": root}
            yield row, {
                "doc_id": row["doc_id"],
                "lang": row["lang"],
                **digests,
                "proof": proof + subroot_proof,
            }
