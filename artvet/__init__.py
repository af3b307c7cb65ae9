"""artvet: find and vet missing album artwork across a music catalogue, on Spark.

The engine selects releases with one unambiguous link to an image source,
resolves each link to its best image through already-fetched pages and API
documents, vets the image bytes, and emits capped, ordered artwork edits with
a reason for every row it turns down. Every stage is a DataFrame plan.
"""

from artvet.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
