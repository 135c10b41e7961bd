SELECT *, coalesce(split_bytes = join_bytes, false) AS agree FROM size_settings
