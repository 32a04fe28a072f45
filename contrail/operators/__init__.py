"""DataFrame-to-DataFrame operators: KPI tables, the Gold join, analysis questions,
quality checks, cleaning, sketches, sampling, the corrections upsert and graph jobs."""
