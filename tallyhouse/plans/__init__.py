"""Write jobs: landing table ingestion, the warehouse build, and the pipeline that runs both."""
