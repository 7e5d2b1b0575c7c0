"""DataFrame -> DataFrame transforms that the stage jobs and reports compose."""
