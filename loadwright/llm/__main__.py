"""Run one of the corpus jobs: ``python -m loadwright.llm <job> --data-dir <folder>``."""

from loadwright.__main__ import main
from loadwright.llm import jobs

JOBS = (
    jobs.benchmark_leaks,
    jobs.duplicate_groups,
    jobs.language_model_scores,
    jobs.language_predictions,
    jobs.license_findings,
    jobs.packing_manifest,
    jobs.piece_round_trips,
    jobs.quality_predictions,
    jobs.quality_verdicts,
    jobs.shard_manifest,
    jobs.shared_prefixes,
    jobs.token_index,
    jobs.training_triplets,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
