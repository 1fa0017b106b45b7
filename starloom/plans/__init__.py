"""Named queries over a folder of extracts, and the refresh jobs."""
