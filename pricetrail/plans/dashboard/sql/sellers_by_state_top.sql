-- uses: sellers_by_state
select row_no, state, sellers from sellers_by_state where row_no <= 8
union all
select 9, 'Otras', sum(sellers)::bigint from sellers_by_state where row_no > 8 having count(*) > 0
