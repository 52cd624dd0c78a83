"""End-to-end pipelines that build, refresh, publish and export the star schema."""
