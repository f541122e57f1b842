"""Command-line interface for the training-data jobs: ``python -m tillhouse.llm list``."""

import sys

from tillhouse.cli import main
from tillhouse.llm import queries

SECTIONS = {
    "Duplicates": (
        queries.exact_duplicate_groups,
        queries.near_duplicate_classes,
        queries.repeated_passage_removal,
    ),
    "Filters": (queries.corpus_languages, queries.url_verdicts, queries.file_licenses),
    "Tokens": (queries.token_counts, queries.bpe_round_trip, queries.packed_sequences),
    "Search": (queries.nearest_embeddings,),
}

if __name__ == "__main__":
    sys.exit(main(sections=SECTIONS))
