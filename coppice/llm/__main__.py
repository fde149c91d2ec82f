"""Run one of the corpus jobs from the command line."""

from coppice.cli import main
from coppice.llm import queries

JOBS = (
    queries.host_quality_rules,
    queries.toxicity_chain,
    queries.license_scan,
    queries.document_fingerprints,
    queries.ngram_jaccard_join,
    queries.suffix_array_dedup,
    queries.block_anchor_dedup,
    queries.sentence_piece_round_trip,
    queries.orc_token_store,
    queries.multi_length_packing,
)

if __name__ == "__main__":
    main(jobs=JOBS)
