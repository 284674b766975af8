"""Ad exchange log jobs: ingestion, request features and a click model."""

__all__ = []
