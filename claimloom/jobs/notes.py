"""Keys of the warehouse metadata notes that jobs use to track their progress."""

# Releases that are already loaded and do not need to be reread.
LOADED_RELEASES = "loaded_releases"
# Releases with raw changes since the last staging run, all staged releases, and releases pending categorization.
CHANGED_RELEASES = "changed_releases"
STAGED_RELEASES = "staged_releases"
UNCATEGORIZED_RELEASES = "uncategorized_releases"
# Per feed: the maximum header or fill surrogate key in use before a rollback.
HIGH_WATER_MARK = "highest_number"
# The releases and completed steps of the last monthly run.
MONTHLY_PROGRESS = "monthly_progress"
