-- uses: archive_catalog
SELECT year, quarter, arg_min(url, (position, url)) AS url FROM archive_catalog
GROUP BY year, quarter ORDER BY year DESC, quarter DESC LIMIT 3
