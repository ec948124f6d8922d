select run_id,
       strftime(timezone('America/Argentina/Buenos_Aires', started_at), '%d/%m/%Y %H:%M') as started_text,
       string_split(run_id, '-')[-1] as short_id,
       case triggered_by when 'schedule' then 'Programada' when 'workflow_dispatch' then 'Manual'
            when 'local' then 'Local' else 'Sin dato' end as origin_label,
       case status when 'success' then 'Exitosa' when 'failed' then 'Fallida'
            when 'running' then 'En curso' else status end as status_label,
       ifnull(round_even(duration_s, 0)::bigint || ' s', '—') as duration_text,
       discovery is true as discovery,
       ifnull(products::text, '—') as products_text,
       ifnull(listings::text, '—') as listings_text
from extract_runs
