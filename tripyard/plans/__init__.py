"""Runnable reports and jobs; each public function takes (spark, tables_root) or explicit folders."""
