"""Command-line interface for the corpus jobs: ``python -m ratewright.llm JOB --source FOLDER ...``."""

import sys

from ratewright import cli
from ratewright.llm import queries

JOB_GROUPS = {
    "Reading a crawl": (queries.resolved_revisits,),
    "Judging documents": (
        queries.predicted_languages,
        queries.quality_rule_verdicts,
        queries.quality_scores,
        queries.toxicity_scores,
    ),
    "Finding copies": (queries.document_fingerprints, queries.near_duplicate_groups),
    "Feeding a trainer": (
        queries.mixed_corpus,
        queries.byte_bpe_round_trip,
        queries.token_file_round_trip,
    ),
}
OPTION_HELP = {
    "source": "folder with the tables documents and labels",
    "archives": "WARC file, folder or glob",
    "target": "new folder for the token files; without it they are not kept",
    "tokenizer_dir": "folder with the vocabulary files; by default TOKENIZER_DIR",
}

if __name__ == "__main__":
    sys.exit(cli.main(topics=JOB_GROUPS, option_help=OPTION_HELP))
