"""Pure-Python reference implementation of the Merkle manifest, built level by level."""

from itertools import batched

from tests.llm.corpora import sha256


def leaf_of(row):
    doc_id, text, lang, source, n_chars = row
    values = (doc_id, source, lang, n_chars, text)
    return sha256(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_merkle_proofs(nodes, fanout):
    """Return the Merkle root and each node's inclusion proof (its siblings at every level)."""
    proofs, indices = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = list(batched(nodes, fanout))
        for proof, idx in zip(proofs, indices):
            group, offset = groups[idx // fanout], idx % fanout
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, indices = [sha256("".join(group)) for group in groups], [
            idx // fanout for idx in indices
        ]
    return nodes[0], proofs


def build_expected_manifest(rows, fanout=3):
    """Return each row with its leaf hash, per-source subroot, Merkle root and inclusion proof."""
    sources = sorted(
        {row[3] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))
    )
    rows_by_source = [
        [row for row in sorted_rows if row[3] == source] for source in sources
    ]
    trees = [
        build_merkle_proofs(list(map(leaf_of, source_rows)), fanout)
        for source_rows in rows_by_source
    ]
    root, subroot_proofs = build_merkle_proofs(
        [subroot for subroot, _ in trees], fanout
    )
    return [
        (row, leaf_of(row), subroot, root, leaf_proof + subroot_proof)
        for source_rows, (subroot, leaf_proofs), subroot_proof in zip(
            rows_by_source, trees, subroot_proofs
        )
        for row, leaf_proof in zip(source_rows, leaf_proofs)
    ]


def build_expected_audit(rows, get_text):
    """Yield each row's proof verification result, with its text replaced by ``get_text(row)``."""
    for row, leaf, subroot, root, proof in build_expected_manifest(rows):
        node = leaf_of((row[0], get_text(row), *row[2:]))
        for left_siblings, right_siblings in proof:
            node = sha256(left_siblings + node + right_siblings)
        yield row[0], leaf, subroot, root, sha256(
            "".join(map("".join, proof))
        ), node, node == root
