"""Load jobs, the star schema, integrity checks, reports and the warehouse."""
