WITH records AS (FROM brewery_feed)
$_versions
