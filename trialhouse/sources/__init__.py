"""Reading extracts and landings; the versioned lake of Bronze, Silver and Gold tables."""
