coalesce(a.value, if(a.field IN ('latitude', 'longitude'), '0', ''))
    <> coalesce(b.value, if(a.field IN ('latitude', 'longitude'), '0', ''))
