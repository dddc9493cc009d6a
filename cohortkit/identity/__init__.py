"""Identity resolution: map IDs to devices, phones and accounts."""
