"""Named jobs. Each takes (spark, base_dir), reads the landed tables under
`base_dir`, composes operators, writes whatever result tables the job owns and
returns its result DataFrame."""
