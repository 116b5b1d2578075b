"""The jobs: staging, star schema, marts and the analyses built on them."""
