"""Reports, their registry, refresh jobs and runnable jobs."""
