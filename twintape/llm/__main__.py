"""Command-line entry point for the corpus jobs: `python -m twintape.llm --help`."""

from twintape.cli import main
from twintape.llm import queries

JOBS = (
    queries.language_guesses,
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.perplexity_scores,
    queries.near_duplicate_groups,
    queries.fingerprint_groups,
    queries.token_counts,
    queries.sampled_segmentations,
    queries.packed_pieces,
    queries.shard_assignments,
)
OPTION_HELP = {
    "limit": "tokens beyond which a document is marked",
    "shards": "number of shards",
}

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS}, option_help=OPTION_HELP)
